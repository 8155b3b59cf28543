SELECT 'customers' AS table_name, 'customerNumber' AS column_name, CAST(count(*) FILTER (WHERE customerNumber IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customerName' AS column_name, CAST(count(*) FILTER (WHERE customerName IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'contactFirstName' AS column_name, CAST(count(*) FILTER (WHERE contactFirstName IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'contactLastName' AS column_name, CAST(count(*) FILTER (WHERE contactLastName IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'phone' AS column_name, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'addressLine1' AS column_name, CAST(count(*) FILTER (WHERE addressLine1 IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'creditLimit' AS column_name, CAST(count(*) FILTER (WHERE creditLimit IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customerSegment' AS column_name, CAST(count(*) FILTER (WHERE customerSegment IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'shop_orders', 'orderNumber', CAST(count(*) FILTER (WHERE orderNumber IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'orderDate', CAST(count(*) FILTER (WHERE orderDate IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'requiredDate', CAST(count(*) FILTER (WHERE requiredDate IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'status', CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customerNumber', CAST(count(*) FILTER (WHERE customerNumber IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'totalAmount', CAST(count(*) FILTER (WHERE totalAmount IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'paymentMethod', CAST(count(*) FILTER (WHERE paymentMethod IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'ingestedAt', CAST(count(*) FILTER (WHERE ingestedAt IS NULL) AS BIGINT) FROM shop_orders
