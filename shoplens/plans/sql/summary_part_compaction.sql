SELECT line FROM landing_lines
WHERE regexp_matches(file_path, '(^|/)part-[^/]*\.csv$') AND line <> '' AND line <> 'orderNumber,orderDate,requiredDate,status,customerNumber,totalAmount,paymentMethod'
