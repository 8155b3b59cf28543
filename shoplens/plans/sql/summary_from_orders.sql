WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT 'Total Customers' AS Metric, CAST((SELECT count(DISTINCT customerNumber) FROM customers) AS DOUBLE) AS Value
UNION ALL SELECT 'Total Products', CAST((SELECT count(*) FROM products) AS DOUBLE)
UNION ALL SELECT 'Total Orders', CAST((SELECT count(DISTINCT orderNumber) FROM shop_orders) AS DOUBLE)
UNION ALL SELECT 'Total Revenue', CAST(s AS DOUBLE) / 100 FROM a
UNION ALL SELECT 'Average Order Value', CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 FROM a
