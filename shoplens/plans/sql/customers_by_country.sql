WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT country, CAST(count(*) AS BIGINT) AS count
FROM cus
GROUP BY country
ORDER BY count DESC, country ASC NULLS LAST
