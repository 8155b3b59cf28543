WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT orderNumber AS id, orderDate AS date, totalAmount AS amount, status FROM cur
