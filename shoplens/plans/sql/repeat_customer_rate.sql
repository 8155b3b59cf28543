WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
per AS (SELECT customerNumber, count(*) AS n FROM cur WHERE customerNumber IS NOT NULL GROUP BY customerNumber)
SELECT CAST(count(*) AS BIGINT) AS customers_with_orders,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS repeat_rate
FROM per
