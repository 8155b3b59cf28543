WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT customerName, phone, city, country, upper(customerName) AS customerNameUpper
FROM cus
WHERE customerSegment = 'Enterprise'
