WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT status, CAST(count(*) AS BIGINT) AS count
FROM cur
GROUP BY status
ORDER BY count DESC, status ASC NULLS LAST
LIMIT 1
