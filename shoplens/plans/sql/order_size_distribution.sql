WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT CASE WHEN totalAmount < 1000 THEN 'Small' WHEN totalAmount < 5000 THEN 'Medium' ELSE 'Large' END AS orderSize,
       CAST(count(*) AS BIGINT) AS count
FROM cur GROUP BY 1 ORDER BY 1
