WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, min(totalAmount) AS mn, max(totalAmount) AS mx, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT CAST(n AS BIGINT) AS order_count, mn AS min_amount, mx AS max_amount,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_amount, CAST(s AS DOUBLE) / 100 AS total_revenue
FROM a
