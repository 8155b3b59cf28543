WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT paymentMethod, CAST(count(*) AS BIGINT) AS count
FROM cur
GROUP BY paymentMethod
ORDER BY count DESC, paymentMethod ASC NULLS LAST
