WITH cus AS (SELECT DISTINCT * FROM customers),
agg AS (SELECT count(*) AS total, count(*) FILTER (WHERE customerSegment = 'Enterprise') AS seg FROM cus)
SELECT 'Total Customers' AS Metric, CAST(total AS DOUBLE) AS Value FROM agg
UNION ALL SELECT 'Enterprise Customers', CAST(seg AS DOUBLE) FROM agg
UNION ALL SELECT 'Enterprise Percentage', CAST(seg AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100 FROM agg
