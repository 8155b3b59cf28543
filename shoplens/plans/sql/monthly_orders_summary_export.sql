SELECT 'Nombre total de clients' AS Metric, CAST((SELECT count(DISTINCT customerNumber) FROM customers) AS DOUBLE) AS Value
UNION ALL SELECT 'Nombre total de produits', CAST((SELECT count(*) FROM products) AS DOUBLE)
UNION ALL SELECT 'Nombre total de commandes', CAST((SELECT count(DISTINCT orderNumber) FROM shop_orders) AS DOUBLE)
