WITH cur AS (SELECT orderNumber, orderDate, status FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
lines AS (SELECT DISTINCT orderNumber, orderLineNumber, productCode, quantityOrdered, priceEach FROM order_lines)
SELECT orderDate, productCategory, status, count(DISTINCT orderNumber) AS order_count, CAST(sum(quantityOrdered) AS BIGINT) AS units,
       CAST(sum(quantityOrdered * CAST(priceEach AS DECIMAL(18,2))) AS DOUBLE) AS sales_value
FROM lines JOIN cur USING (orderNumber) LEFT JOIN products USING (productCode)
WHERE orderDate IS NOT NULL
GROUP BY orderDate, productCategory, status
