WITH cur AS (SELECT orderNumber, orderDate FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
sales AS (
  SELECT DISTINCT l.orderNumber, orderLineNumber, productCode, orderDate, priceEach
  FROM order_lines l JOIN cur USING (orderNumber) WHERE productCode IS NOT NULL AND priceEach IS NOT NULL AND orderDate IS NOT NULL
),
closing AS (
  SELECT productCode, orderDate, priceEach FROM sales
  QUALIFY row_number() OVER (PARTITION BY productCode, orderDate ORDER BY orderNumber DESC, orderLineNumber DESC) = 1
),
moves AS (
  SELECT productCode, orderDate, lag(orderDate) OVER w AS previous_date, lag(priceEach) OVER w AS previous_price
  FROM closing WINDOW w AS (PARTITION BY productCode ORDER BY orderDate)
)
SELECT orderNumber, orderLineNumber, productCode, orderDate, priceEach, previous_date, previous_price,
       CAST(CAST(priceEach AS DECIMAL(18,2)) - CAST(previous_price AS DECIMAL(18,2)) AS DOUBLE) AS price_change
FROM sales JOIN moves USING (productCode, orderDate)
