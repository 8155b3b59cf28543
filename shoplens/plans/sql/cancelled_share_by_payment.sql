WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT paymentMethod, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS DOUBLE) / count(*) AS cancelled_share
FROM cur GROUP BY paymentMethod ORDER BY paymentMethod ASC NULLS LAST
