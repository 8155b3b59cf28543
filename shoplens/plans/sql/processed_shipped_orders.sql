WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT orderNumber, orderDate, CAST(round(CAST(totalAmount AS DECIMAL(18,2)), 0) AS DOUBLE) AS amountRounded,
       CASE WHEN totalAmount > 5000 THEN 'High' WHEN totalAmount > 2000 THEN 'Medium' ELSE 'Low' END AS priority,
       status
FROM cur WHERE status = 'Shipped'
