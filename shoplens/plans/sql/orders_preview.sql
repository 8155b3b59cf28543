SELECT orderNumber, orderDate, requiredDate, status, customerNumber, totalAmount, paymentMethod, ingestedAt
FROM shop_orders ORDER BY orderNumber, ingestedAt LIMIT 5
