WITH lin AS (SELECT DISTINCT * FROM order_lines), cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
l AS (
  SELECT orderNumber, coalesce(sum(quantityOrdered * CAST(CAST(priceEach AS DECIMAL(18,2)) * 100 AS HUGEINT)), 0) AS s,
         count(*) FILTER (WHERE priceEach IS NULL) AS missing
  FROM lin GROUP BY orderNumber
)
SELECT cur.orderNumber, cur.totalAmount AS recorded_total, CAST(l.s AS DOUBLE) / 100 AS line_total,
       CAST(l.missing AS BIGINT) AS missing_prices,
       CAST(CAST(cur.totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT) = l.s AS matches
FROM cur JOIN l ON l.orderNumber = cur.orderNumber
