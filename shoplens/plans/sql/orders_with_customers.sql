WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
cus AS (SELECT DISTINCT * FROM customers)
SELECT cur.customerNumber, cur.orderNumber, cur.orderDate, cur.requiredDate, cur.status, cur.totalAmount, cur.paymentMethod,
       cus.customerName, cus.contactFirstName, cus.contactLastName, cus.phone, cus.addressLine1, cus.city, cus.state,
       cus.country, cus.creditLimit, cus.customerSegment
FROM cur JOIN cus ON cur.customerNumber = cus.customerNumber
