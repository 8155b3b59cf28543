WITH feed AS (SELECT DISTINCT * FROM shop_orders),
marked AS (SELECT *, lag(ingestedAt) OVER w IS NULL OR lag(orderDate) OVER w IS DISTINCT FROM orderDate OR lag(requiredDate) OVER w IS DISTINCT FROM requiredDate
             OR lag(status) OVER w IS DISTINCT FROM status OR lag(customerNumber) OVER w IS DISTINCT FROM customerNumber
             OR lag(totalAmount) OVER w IS DISTINCT FROM totalAmount OR lag(paymentMethod) OVER w IS DISTINCT FROM paymentMethod AS opens
           FROM feed WINDOW w AS (PARTITION BY orderNumber ORDER BY ingestedAt))
SELECT * EXCLUDE (ingestedAt, opens), ingestedAt AS valid_from, lead(ingestedAt) OVER v AS valid_to, lead(ingestedAt) OVER v IS NULL AS is_current
FROM marked WHERE opens WINDOW v AS (PARTITION BY orderNumber ORDER BY ingestedAt)
