WITH d AS (
  SELECT orderDate, epoch_us(ingestedAt) - CAST(date_diff('day', DATE '1970-01-01', orderDate) AS BIGINT) * 86400000000 AS delay
  FROM shop_orders WHERE orderDate IS NOT NULL
)
SELECT CAST(year(orderDate) AS INTEGER) AS orderYear, CAST(month(orderDate) AS INTEGER) AS orderMonth,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 7 * 86400000000) AS BIGINT) AS late_rows,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1, 2 ORDER BY 1, 2
