WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
rows AS (
  SELECT file_path, line_number, string_split(line, ',') AS f
  FROM landing_lines
  WHERE file_path LIKE '%.csv' AND line <> '' AND line <> 'orderNumber,orderDate,requiredDate,status,customerNumber,totalAmount,paymentMethod'
),
clean AS (
  SELECT file_path, line_number, len(f) AS n,
         list_transform(f, lambda x: CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                                     THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END) AS g
  FROM rows
),
typed AS (
  SELECT file_path, line_number,
         CASE WHEN regexp_full_match(g[1], '-?[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS orderNumber,
         CASE WHEN regexp_full_match(g[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(g[2] AS DATE) END AS orderDate,
         CASE WHEN regexp_full_match(g[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(g[3] AS DATE) END AS requiredDate,
         CASE WHEN g[4] IN ('Shipped', 'Processing', 'Delivered', 'Cancelled', 'Pending') THEN g[4] END AS status,
         CASE WHEN regexp_full_match(g[5], '-?[0-9]+') THEN TRY_CAST(g[5] AS BIGINT) END AS customerNumber,
         CASE WHEN regexp_full_match(g[6], '-?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(g[6] AS DOUBLE) END AS totalAmount,
         CASE WHEN g[7] IN ('Credit Card', 'PayPal', 'Bank Transfer', 'Debit Card') THEN g[7] END AS paymentMethod,
         n
  FROM clean
),
valid AS (
  SELECT * FROM typed
  WHERE n = 7 AND orderNumber IS NOT NULL AND orderDate IS NOT NULL AND requiredDate IS NOT NULL AND status IS NOT NULL
    AND customerNumber IS NOT NULL AND totalAmount IS NOT NULL AND paymentMethod IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY file_path DESC, line_number DESC) = 1
)
SELECT orderNumber, orderDate, requiredDate, status, customerNumber, totalAmount, paymentMethod FROM cur WHERE orderNumber NOT IN (SELECT orderNumber FROM valid)
UNION ALL
SELECT orderNumber, orderDate, requiredDate, status, customerNumber, totalAmount, paymentMethod FROM valid
