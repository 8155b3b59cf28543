WITH raw AS (
  SELECT 'customers' AS table_name, 'customerSegment' AS column_name, customerSegment AS raw_value FROM customers
  UNION ALL SELECT 'customers', 'country', country FROM customers
  UNION ALL SELECT 'products', 'productCategory', productCategory FROM products
  UNION ALL SELECT 'shop_orders', 'status', status FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'paymentMethod', paymentMethod FROM shop_orders
),
counts AS (
  SELECT table_name, column_name, raw_value, trim(regexp_replace(raw_value, '[ \t\r\n]+', ' ', 'g')) AS spelling, count(*) AS row_count
  FROM raw WHERE raw_value IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT table_name, column_name, upper(spelling) AS k, spelling AS clean_value FROM counts GROUP BY table_name, column_name, spelling
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name, upper(spelling) ORDER BY sum(row_count) DESC, spelling) = 1
)
SELECT c.table_name, c.column_name, raw_value, clean_value, row_count
FROM counts c JOIN best b ON c.table_name = b.table_name AND c.column_name = b.column_name AND upper(spelling) = k
