WITH lin AS (SELECT DISTINCT * FROM order_lines), cur AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) AS rk FROM shop_orders) WHERE rk = 1)
SELECT lin.orderNumber, orderLineNumber, orderDate, status, CASE WHEN cur.customerNumber IN (SELECT customerNumber FROM customers) THEN cur.customerNumber END AS customerNumber,
       p.productCode, quantityOrdered, priceEach, CAST(quantityOrdered * CAST(priceEach AS DECIMAL(18,2)) AS DOUBLE) AS sales_value
FROM lin LEFT JOIN cur ON cur.orderNumber = lin.orderNumber LEFT JOIN products p ON p.productCode = lin.productCode
