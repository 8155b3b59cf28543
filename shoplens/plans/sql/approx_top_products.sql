WITH c AS (SELECT productCode, count(*) AS n FROM order_lines WHERE productCode IS NOT NULL GROUP BY productCode)
SELECT productCode, CAST(n AS BIGINT) AS line_count FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
ORDER BY line_count DESC, productCode
