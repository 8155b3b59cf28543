WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT orderNumber, orderDate, requiredDate, status, customerNumber, totalAmount, paymentMethod,
       CASE WHEN totalAmount > 5000 THEN 'High' WHEN totalAmount > 2000 THEN 'Medium' ELSE 'Low' END AS priority
FROM cur
