WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1), cus AS (SELECT DISTINCT * FROM customers)
SELECT cus.country, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(CAST(CAST(cur.totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS revenue
FROM cur JOIN cus ON cur.customerNumber = cus.customerNumber
GROUP BY cus.country
ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST
