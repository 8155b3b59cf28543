SELECT 'Total Customers' AS Metric, CAST((SELECT count(DISTINCT customerNumber) FROM customers) AS DOUBLE) AS Value
UNION ALL SELECT 'Total Products', CAST((SELECT count(*) FROM products) AS DOUBLE)
UNION ALL SELECT 'Total Orders', CAST((SELECT count(DISTINCT orderNumber) FROM shop_orders) AS DOUBLE)
