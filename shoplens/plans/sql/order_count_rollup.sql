WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
m AS (SELECT CAST(year(orderDate) AS INTEGER) AS y, CAST(month(orderDate) AS INTEGER) AS mo, totalAmount FROM cur)
SELECT 0 AS level, y AS orderYear, mo AS orderMonth, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS revenue FROM m GROUP BY y, mo
UNION ALL
SELECT 1, y, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT), CAST(sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 FROM m GROUP BY y
UNION ALL
SELECT 2, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT), CAST(sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 FROM m
ORDER BY 1, 2 ASC NULLS LAST, 3 ASC NULLS LAST
