WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1), cus AS (SELECT DISTINCT * FROM customers)
SELECT cus.customerSegment,
       CAST(count(*) FILTER (WHERE status = 'Shipped') AS BIGINT) AS Shipped,
       CAST(count(*) FILTER (WHERE status = 'Processing') AS BIGINT) AS Processing,
       CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS Delivered,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS Cancelled,
       CAST(count(*) FILTER (WHERE status = 'Pending') AS BIGINT) AS Pending,
       CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Shipped', 'Processing', 'Delivered', 'Cancelled', 'Pending')) AS BIGINT) AS other_status
FROM cur JOIN cus ON cur.customerNumber = cus.customerNumber
GROUP BY cus.customerSegment
ORDER BY customerSegment ASC NULLS LAST
