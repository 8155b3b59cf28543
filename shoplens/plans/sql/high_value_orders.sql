WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT orderNumber, orderDate, requiredDate, status, customerNumber, totalAmount, paymentMethod FROM cur WHERE totalAmount > 5000
