SELECT productCategory, CAST(sum(quantityInStock) AS BIGINT) AS totalStock
FROM products GROUP BY productCategory
ORDER BY totalStock DESC NULLS LAST, productCategory ASC NULLS LAST LIMIT 1
