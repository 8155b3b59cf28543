WITH cur AS (SELECT customerNumber, orderDate FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
days AS (SELECT DISTINCT customerNumber, orderDate FROM cur WHERE customerNumber IS NOT NULL AND orderDate IS NOT NULL),
waits AS (SELECT orderDate, lead(orderDate) OVER (PARTITION BY customerNumber ORDER BY orderDate) AS following FROM days),
lengths AS (SELECT CAST(coalesce(following, (SELECT max(orderDate) FROM days)) - orderDate AS INTEGER) AS days, following FROM waits),
counts AS (SELECT days, count(*) AS waits, count(following) AS reordered FROM lengths GROUP BY days),
risks AS (SELECT days, CAST(sum(waits) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, reordered FROM counts)
SELECT days, at_risk, reordered, product(1 - reordered / at_risk) OVER (ORDER BY days) AS still_waiting FROM risks WHERE reordered > 0
