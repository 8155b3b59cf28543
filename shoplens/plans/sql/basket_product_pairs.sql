WITH b AS (SELECT DISTINCT orderNumber, productCode FROM order_lines WHERE productCode IS NOT NULL)
SELECT x.productCode AS product_a, y.productCode AS product_b, CAST(count(*) AS BIGINT) AS order_count
FROM b x JOIN b y ON x.orderNumber = y.orderNumber AND x.productCode < y.productCode
GROUP BY 1, 2 HAVING count(*) >= 5
ORDER BY order_count DESC, product_a, product_b
