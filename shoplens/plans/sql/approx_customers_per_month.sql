WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT CAST(year(orderDate) AS INTEGER) AS orderYear, CAST(month(orderDate) AS INTEGER) AS orderMonth,
       CAST(count(DISTINCT customerNumber) AS BIGINT) AS customers
FROM cur WHERE orderDate IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
