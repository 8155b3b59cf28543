SELECT DISTINCT orderNumber, 'ORDER-' || lpad(CAST(orderNumber AS VARCHAR), CAST(greatest(5, length(CAST(orderNumber AS VARCHAR))) AS INTEGER), '0') AS orderCode
FROM shop_orders
