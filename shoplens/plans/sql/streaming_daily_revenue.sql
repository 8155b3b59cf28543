WITH ontime AS (
  SELECT * FROM shop_orders
  WHERE orderDate IS NOT NULL
    AND epoch_us(ingestedAt) < (CAST(date_diff('day', DATE '1970-01-01', orderDate) AS BIGINT) + 31) * 86400000000
  QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1
)
SELECT orderDate, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS revenue
FROM ontime GROUP BY orderDate ORDER BY orderDate
