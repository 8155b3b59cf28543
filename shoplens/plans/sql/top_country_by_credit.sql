WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT country, CAST(sum(CAST(CAST(creditLimit AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS totalCreditLimit
FROM cus
GROUP BY country
ORDER BY totalCreditLimit DESC NULLS LAST, country ASC NULLS LAST
LIMIT 1
