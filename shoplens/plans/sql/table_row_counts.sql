SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'shop_orders', CAST(count(*) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'order_lines', CAST(count(*) AS BIGINT) FROM order_lines
