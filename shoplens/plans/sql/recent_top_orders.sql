WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT orderNumber, orderDate, requiredDate, status, customerNumber, totalAmount, paymentMethod, totalAmount > 3000 AS isLargeOrder,
       'ORDER-' || lpad(CAST(orderNumber AS VARCHAR), CAST(greatest(5, length(CAST(orderNumber AS VARCHAR))) AS INTEGER), '0') AS orderCode
FROM cur
WHERE orderDate >= DATE '2024-06-01' AND status IN ('Processing', 'Shipped')
ORDER BY totalAmount DESC NULLS LAST, orderNumber ASC
LIMIT 10
