WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
m AS (
  SELECT CAST(year(orderDate) AS INTEGER) AS orderYear, CAST(month(orderDate) AS INTEGER) AS orderMonth, paymentMethod,
         count(*) AS n
  FROM cur WHERE orderDate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT orderYear, orderMonth, paymentMethod, CAST(n AS BIGINT) AS order_count,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY orderYear, orderMonth) AS share
FROM m ORDER BY 1, 2, 3 ASC NULLS LAST
