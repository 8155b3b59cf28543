WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT CAST(year(orderDate) AS INTEGER) AS orderYear, CAST(month(orderDate) AS INTEGER) AS orderMonth,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS revenue
FROM cur GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
