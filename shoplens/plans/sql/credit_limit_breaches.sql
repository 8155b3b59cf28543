WITH cur AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) AS rk FROM shop_orders) WHERE rk = 1),
due AS (SELECT customerNumber, count(*) AS open_orders, coalesce(sum(CAST(totalAmount AS DECIMAL(18,2))), 0) AS s
        FROM cur WHERE status IN ('Pending', 'Processing') GROUP BY 1)
SELECT customerNumber, customerName, creditLimit, open_orders, CAST(s AS DOUBLE) AS open_amount, CAST(s - CAST(creditLimit AS DECIMAL(18,2)) AS DOUBLE) AS excess
FROM (SELECT DISTINCT customerNumber, customerName, creditLimit FROM customers) JOIN due USING (customerNumber)
WHERE s > CAST(creditLimit AS DECIMAL(18,2))
