WITH rows AS (
  SELECT file_path, line_number, line FROM landing_lines
  WHERE file_path LIKE '%.csv' AND line <> '' AND line <> 'orderNumber,orderDate,requiredDate,status,customerNumber,totalAmount,paymentMethod'
),
f AS (
  SELECT file_path, line_number,
         CASE WHEN len(string_split(line, ',')) >= 2 THEN trim(string_split(line, ',')[2]) END AS orderDate_text
  FROM rows
)
SELECT file_path, line_number, orderDate_text,
       CASE WHEN regexp_full_match(orderDate_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(orderDate_text AS DATE) END AS orderDate
FROM f
