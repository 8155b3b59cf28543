SELECT productCategory, CAST(sum(quantityInStock) AS BIGINT) AS units,
       CAST(sum(quantityInStock * CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS value_at_cost,
       CAST(sum(quantityInStock * CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS value_at_list
FROM products GROUP BY productCategory ORDER BY productCategory ASC NULLS LAST
