SELECT productCategory, CAST(count(*) AS BIGINT) AS count
FROM products
GROUP BY productCategory
ORDER BY count DESC, productCategory ASC NULLS LAST
