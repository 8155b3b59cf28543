SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT customerNumber) + max(CASE WHEN customerNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT customerNumber) - max(CASE WHEN customerNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicates
FROM customers
UNION ALL
SELECT 'shop_orders', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT orderNumber) + max(CASE WHEN orderNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(count(*) - count(DISTINCT orderNumber) - max(CASE WHEN orderNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM shop_orders
