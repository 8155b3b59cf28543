WITH done AS (SELECT orderNumber, min(ingestedAt) AS fulfilled_at FROM shop_orders WHERE status IN ('Shipped', 'Delivered') GROUP BY 1),
cur AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) AS rk FROM shop_orders) WHERE rk = 1)
SELECT orderNumber, orderDate, fulfilled_at, CAST(CAST(fulfilled_at AS DATE) - orderDate AS INTEGER) AS delay_days FROM done JOIN cur USING (orderNumber)
