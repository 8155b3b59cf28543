WITH RECURSIVE cus AS (SELECT DISTINCT customerNumber, customerName, phone, city FROM customers),
k AS (
  SELECT customerNumber, 'name:' || trim(regexp_replace(upper(customerName), '\s+', ' ', 'g')) || chr(1) || city AS key
  FROM cus WHERE customerName IS NOT NULL AND city IS NOT NULL
  UNION
  SELECT customerNumber, 'phone:' || right(d, 10)
  FROM (SELECT customerNumber, regexp_replace(regexp_extract(phone, '^[^\p{L}]*'), '[^0-9]', '', 'g') AS d FROM cus WHERE phone IS NOT NULL)
  WHERE length(d) >= 10
),
e AS (SELECT DISTINCT a.customerNumber AS src, b.customerNumber AS dst FROM k a JOIN k b USING (key)),
reach(node, label) AS (
  SELECT src, dst FROM e
  UNION
  SELECT reach.node, e.dst FROM reach JOIN e ON reach.label = e.src
),
grp AS (SELECT node, min(label) AS group_id FROM reach GROUP BY node),
sized AS (SELECT node, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp)
SELECT node AS customerNumber, group_id, CAST(group_size AS BIGINT) AS group_size
FROM sized WHERE group_size >= 2
ORDER BY group_id, customerNumber
