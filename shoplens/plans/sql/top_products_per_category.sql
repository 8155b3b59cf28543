WITH lin AS (SELECT DISTINCT * FROM order_lines),
per AS (
  SELECT p.productCategory, p.productCode, p.productName, sum(lin.quantityOrdered) AS units,
         sum(lin.quantityOrdered * CAST(CAST(lin.priceEach AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s
  FROM lin JOIN products p ON p.productCode = lin.productCode
  GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY productCategory ORDER BY s DESC NULLS LAST, productCode ASC) AS rk FROM per)
SELECT productCategory, CAST(rk AS INTEGER) AS rank, productCode, productName, CAST(units AS BIGINT) AS units, CAST(s AS DOUBLE) / 100 AS revenue
FROM r WHERE rk <= 3 ORDER BY productCategory ASC NULLS LAST, rank
