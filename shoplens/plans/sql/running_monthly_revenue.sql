WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
m AS (
  SELECT CAST(year(orderDate) AS INTEGER) AS orderYear, CAST(month(orderDate) AS INTEGER) AS orderMonth,
         coalesce(sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)), 0) AS s
  FROM cur WHERE orderDate IS NOT NULL GROUP BY 1, 2
)
SELECT orderYear, orderMonth, CAST(s AS DOUBLE) / 100 AS revenue,
       CAST(sum(s) OVER (ORDER BY orderYear, orderMonth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS cumulative_revenue
FROM m ORDER BY 1, 2
