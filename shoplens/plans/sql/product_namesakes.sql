SELECT productName, CAST(count(*) AS BIGINT) AS product_count, list_sort(list(productCode)) AS productCodes
FROM products GROUP BY productName HAVING count(*) >= 2 ORDER BY productName ASC NULLS LAST
