WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT * FROM cus WHERE country = 'USA'
