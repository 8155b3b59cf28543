SELECT 'summary' AS report, CAST(Metric AS VARCHAR) AS key, 'Value' AS measure, CAST(Value AS DOUBLE) AS value FROM (WITH lin AS (SELECT DISTINCT * FROM order_lines), cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1), cus AS (SELECT DISTINCT * FROM customers),
enr AS (
  SELECT lin.orderNumber, lin.orderLineNumber, lin.productCode, lin.quantityOrdered, lin.priceEach,
         p.productName, p.productCategory, cur.orderDate, cur.status, cur.customerNumber, cus.customerName, cus.country
  FROM lin
  JOIN products p ON p.productCode = lin.productCode
  JOIN cur ON cur.orderNumber = lin.orderNumber
  JOIN cus ON cus.customerNumber = cur.customerNumber
),
v AS (SELECT orderNumber, sum(CAST(CAST(priceEach AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM enr GROUP BY orderNumber)
SELECT 'Total Customers' AS Metric, CAST((SELECT count(DISTINCT customerNumber) FROM customers) AS DOUBLE) AS Value
UNION ALL SELECT 'Total Products', CAST((SELECT count(*) FROM products) AS DOUBLE)
UNION ALL SELECT 'Total Orders', CAST((SELECT count(DISTINCT orderNumber) FROM shop_orders) AS DOUBLE)
UNION ALL SELECT 'Total Revenue', (SELECT CAST(sum(CAST(CAST(priceEach AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 FROM enr)
UNION ALL SELECT 'Average Order Value', (SELECT (CAST(sum(s) AS DOUBLE) / 100) / NULLIF(count(s), 0) FROM v)) t
UNION ALL
SELECT 'clients_by_segment' AS report, CAST(customerSegment AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT customerSegment, CAST(count(*) AS BIGINT) AS count
FROM cus
GROUP BY customerSegment
ORDER BY count DESC, customerSegment ASC NULLS LAST) t
UNION ALL
SELECT 'top_countries' AS report, CAST(country AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT country, CAST(count(*) AS BIGINT) AS count
FROM cus
GROUP BY country
ORDER BY count DESC, country ASC NULLS LAST) t
UNION ALL
SELECT 'orders_by_status' AS report, CAST(status AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT status, CAST(count(*) AS BIGINT) AS count
FROM cur
GROUP BY status
ORDER BY count DESC, status ASC NULLS LAST) t
UNION ALL
SELECT 'orders_by_payment' AS report, CAST(paymentMethod AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT paymentMethod, CAST(count(*) AS BIGINT) AS count
FROM cur
GROUP BY paymentMethod
ORDER BY count DESC, paymentMethod ASC NULLS LAST) t
UNION ALL
SELECT 'products_by_category' AS report, CAST(productCategory AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (SELECT productCategory, CAST(count(*) AS BIGINT) AS count
FROM products
GROUP BY productCategory
ORDER BY count DESC, productCategory ASC NULLS LAST) t
UNION ALL
SELECT 'revenue_by_product' AS report, CAST(productName AS VARCHAR) AS key, 'revenue' AS measure, CAST(revenue AS DOUBLE) AS value FROM (WITH lin AS (SELECT DISTINCT * FROM order_lines), cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1), cus AS (SELECT DISTINCT * FROM customers),
enr AS (
  SELECT lin.orderNumber, lin.orderLineNumber, lin.productCode, lin.quantityOrdered, lin.priceEach,
         p.productName, p.productCategory, cur.orderDate, cur.status, cur.customerNumber, cus.customerName, cus.country
  FROM lin
  JOIN products p ON p.productCode = lin.productCode
  JOIN cur ON cur.orderNumber = lin.orderNumber
  JOIN cus ON cus.customerNumber = cur.customerNumber
)
SELECT productName, CAST(sum(CAST(CAST(priceEach AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS revenue
FROM enr GROUP BY productName ORDER BY revenue DESC NULLS LAST, productName ASC NULLS LAST) t
UNION ALL
SELECT 'q1_top_country_credit' AS report, CAST(country AS VARCHAR) AS key, 'totalCreditLimit' AS measure, CAST(totalCreditLimit AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT country, CAST(sum(CAST(CAST(creditLimit AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS totalCreditLimit
FROM cus
GROUP BY country
ORDER BY totalCreditLimit DESC NULLS LAST, country ASC NULLS LAST
LIMIT 1) t
UNION ALL
SELECT 'q2_most_common_status' AS report, CAST(status AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT status, CAST(count(*) AS BIGINT) AS count
FROM cur
GROUP BY status
ORDER BY count DESC, status ASC NULLS LAST
LIMIT 1) t
UNION ALL
SELECT 'q3_category_most_stock' AS report, CAST(productCategory AS VARCHAR) AS key, 'totalStock' AS measure, CAST(totalStock AS DOUBLE) AS value FROM (SELECT productCategory, CAST(sum(quantityInStock) AS BIGINT) AS totalStock
FROM products GROUP BY productCategory
ORDER BY totalStock DESC NULLS LAST, productCategory ASC NULLS LAST LIMIT 1) t
UNION ALL
SELECT 'q4_enterprise_percentage' AS report, CAST(Metric AS VARCHAR) AS key, 'Value' AS measure, CAST(Value AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers),
agg AS (SELECT count(*) AS total, count(*) FILTER (WHERE customerSegment = 'Enterprise') AS seg FROM cus)
SELECT 'Total Customers' AS Metric, CAST(total AS DOUBLE) AS Value FROM agg
UNION ALL SELECT 'Enterprise Customers', CAST(seg AS DOUBLE) FROM agg
UNION ALL SELECT 'Enterprise Percentage', CAST(seg AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100 FROM agg) t
UNION ALL
SELECT 'q5_orders_by_month' AS report, CAST(orderMonth AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT CAST(month(orderDate) AS INTEGER) AS orderMonth, CAST(count(*) AS BIGINT) AS count
FROM cur GROUP BY 1 ORDER BY 1 ASC NULLS LAST) t
