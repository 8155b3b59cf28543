WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT CAST(month(orderDate) AS INTEGER) AS orderMonth, CAST(count(*) AS BIGINT) AS count
FROM cur GROUP BY 1 ORDER BY 1 ASC NULLS LAST
