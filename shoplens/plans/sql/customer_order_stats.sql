WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT customerNumber, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS total_spend,
       (CAST(sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100) / NULLIF(count(totalAmount), 0) AS avg_order_value,
       min(orderDate) AS first_order_date, max(orderDate) AS last_order_date
FROM cur
WHERE customerNumber IS NOT NULL
GROUP BY customerNumber
