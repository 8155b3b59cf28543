WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT customerSegment, CAST(count(*) AS BIGINT) AS count
FROM cus
GROUP BY customerSegment
ORDER BY count DESC, customerSegment ASC NULLS LAST
