SELECT productCode, productName, productCategory FROM products
WHERE productCode NOT IN (SELECT productCode FROM order_lines WHERE productCode IS NOT NULL)
ORDER BY productCode
