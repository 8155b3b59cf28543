WITH lin AS (SELECT DISTINCT * FROM order_lines),
sold AS (SELECT productCode, sum(quantityOrdered * CAST(CAST(priceEach AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM lin GROUP BY 1),
rev AS (SELECT p.productCode, coalesce(s, 0) AS s FROM products p LEFT JOIN sold ON sold.productCode = p.productCode),
run AS (SELECT *, row_number() OVER w AS rk, sum(s) OVER w AS upto, sum(s) OVER () AS total FROM rev
        WINDOW w AS (ORDER BY s DESC, productCode ROWS UNBOUNDED PRECEDING))
SELECT productCode, CAST(s AS DOUBLE) / 100 AS revenue, rk AS rank, CAST(upto AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS cumulative_share,
       CASE WHEN s = 0 THEN 'C' WHEN upto - s < 0.8 * total THEN 'A' WHEN upto - s < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM run
