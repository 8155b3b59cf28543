WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT customerNumber, customerName, country
FROM cus
WHERE customerNumber NOT IN (SELECT customerNumber FROM shop_orders WHERE customerNumber IS NOT NULL)
ORDER BY customerNumber
