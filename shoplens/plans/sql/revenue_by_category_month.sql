WITH lin AS (SELECT DISTINCT * FROM order_lines), cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT p.productCategory, CAST(year(cur.orderDate) AS INTEGER) AS orderYear, CAST(month(cur.orderDate) AS INTEGER) AS orderMonth,
       CAST(sum(lin.quantityOrdered) AS BIGINT) AS units,
       CAST(sum(lin.quantityOrdered * CAST(CAST(lin.priceEach AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS sales_value
FROM lin JOIN products p ON p.productCode = lin.productCode JOIN cur ON cur.orderNumber = lin.orderNumber
GROUP BY 1, 2, 3 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST
