WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1), cus AS (SELECT DISTINCT * FROM customers),
per AS (
  SELECT cus.country, cus.customerNumber, cus.customerName, count(*) AS order_count,
         coalesce(sum(CAST(CAST(cur.totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)), 0) AS spend_cents
  FROM cur JOIN cus ON cur.customerNumber = cus.customerNumber
  GROUP BY cus.country, cus.customerNumber, cus.customerName
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY spend_cents DESC, customerNumber ASC) AS rk FROM per
)
SELECT country, CAST(rk AS INTEGER) AS rank, customerNumber, customerName, CAST(order_count AS BIGINT) AS order_count,
       CAST(spend_cents AS DOUBLE) / 100 AS spend
FROM ranked WHERE rk <= 5
ORDER BY country ASC NULLS LAST, rank
