SELECT * FROM (
  SELECT DISTINCT 'status' AS column_name, status AS value FROM shop_orders
  UNION
  SELECT DISTINCT 'paymentMethod', paymentMethod FROM shop_orders
) ORDER BY column_name, value ASC NULLS LAST
