WITH lin AS (SELECT DISTINCT * FROM order_lines), cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1), cus AS (SELECT DISTINCT * FROM customers),
enr AS (
  SELECT lin.orderNumber, lin.orderLineNumber, lin.productCode, lin.quantityOrdered, lin.priceEach,
         p.productName, p.productCategory, cur.orderDate, cur.status, cur.customerNumber, cus.customerName, cus.country
  FROM lin
  JOIN products p ON p.productCode = lin.productCode
  JOIN cur ON cur.orderNumber = lin.orderNumber
  JOIN cus ON cus.customerNumber = cur.customerNumber
),
v AS (SELECT orderNumber, sum(CAST(CAST(priceEach AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM enr GROUP BY orderNumber)
SELECT (CAST(sum(s) AS DOUBLE) / 100) / NULLIF(count(s), 0) AS avgOrderValue FROM v
