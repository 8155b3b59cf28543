WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT CAST(s AS DOUBLE) / 100 AS totalRevenue, (CAST(s AS DOUBLE) / 100) / NULLIF(n, 0) AS avgOrderValue FROM a
