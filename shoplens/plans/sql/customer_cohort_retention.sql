WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
act AS (
  SELECT DISTINCT customerNumber, CAST(date_trunc('month', orderDate) AS DATE) AS m
  FROM cur WHERE customerNumber IS NOT NULL AND orderDate IS NOT NULL
),
coh AS (SELECT customerNumber, min(m) AS cohort_month FROM act GROUP BY customerNumber),
cnt AS (
  SELECT coh.cohort_month,
         CAST(date_diff('month', coh.cohort_month, act.m) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM act JOIN coh USING (customerNumber)
  GROUP BY 1, 2
)
SELECT cnt.cohort_month, cnt.months_since, CAST(cnt.active_customers AS BIGINT) AS active_customers,
       CAST(s.active_customers AS BIGINT) AS cohort_size
FROM cnt JOIN cnt s ON s.cohort_month = cnt.cohort_month AND s.months_since = 0
ORDER BY 1, 2
