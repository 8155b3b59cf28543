SELECT 'order_without_customer' AS check_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT customerNumber) AS BIGINT) AS key_count
FROM shop_orders o WHERE customerNumber IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customerNumber = o.customerNumber)
UNION ALL
SELECT 'order_null_customer', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM shop_orders WHERE customerNumber IS NULL
UNION ALL
SELECT 'line_without_order', CAST(count(*) AS BIGINT), CAST(count(DISTINCT orderNumber) AS BIGINT)
FROM order_lines l WHERE orderNumber IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.orderNumber = l.orderNumber)
UNION ALL
SELECT 'line_without_product', CAST(count(*) AS BIGINT), CAST(count(DISTINCT productCode) AS BIGINT)
FROM order_lines l WHERE productCode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.productCode = l.productCode)
UNION ALL
SELECT 'line_null_product', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM order_lines WHERE productCode IS NULL
