SELECT 'table_row_counts' AS report, CAST(table_name AS VARCHAR) AS key, 'row_count' AS measure, CAST(row_count AS DOUBLE) AS value FROM (SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'shop_orders', CAST(count(*) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'order_lines', CAST(count(*) AS BIGINT) FROM order_lines) t
UNION ALL
SELECT 'column_null_profile' AS report, concat_ws('|', coalesce(CAST(table_name AS VARCHAR), ''), coalesce(CAST(column_name AS VARCHAR), '')) AS key, 'null_count' AS measure, CAST(null_count AS DOUBLE) AS value FROM (SELECT 'customers' AS table_name, 'customerNumber' AS column_name, CAST(count(*) FILTER (WHERE customerNumber IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customerName' AS column_name, CAST(count(*) FILTER (WHERE customerName IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'contactFirstName' AS column_name, CAST(count(*) FILTER (WHERE contactFirstName IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'contactLastName' AS column_name, CAST(count(*) FILTER (WHERE contactLastName IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'phone' AS column_name, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'addressLine1' AS column_name, CAST(count(*) FILTER (WHERE addressLine1 IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'creditLimit' AS column_name, CAST(count(*) FILTER (WHERE creditLimit IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customerSegment' AS column_name, CAST(count(*) FILTER (WHERE customerSegment IS NULL) AS BIGINT) AS null_count FROM customers
UNION ALL SELECT 'shop_orders', 'orderNumber', CAST(count(*) FILTER (WHERE orderNumber IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'orderDate', CAST(count(*) FILTER (WHERE orderDate IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'requiredDate', CAST(count(*) FILTER (WHERE requiredDate IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'status', CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customerNumber', CAST(count(*) FILTER (WHERE customerNumber IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'totalAmount', CAST(count(*) FILTER (WHERE totalAmount IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'paymentMethod', CAST(count(*) FILTER (WHERE paymentMethod IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'ingestedAt', CAST(count(*) FILTER (WHERE ingestedAt IS NULL) AS BIGINT) FROM shop_orders) t
UNION ALL
SELECT 'duplicate_key_check' AS report, CAST(table_name AS VARCHAR) AS key, 'total_rows' AS measure, CAST(total_rows AS DOUBLE) AS value FROM (SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT customerNumber) + max(CASE WHEN customerNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT customerNumber) - max(CASE WHEN customerNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicates
FROM customers
UNION ALL
SELECT 'shop_orders', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT orderNumber) + max(CASE WHEN orderNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(count(*) - count(DISTINCT orderNumber) - max(CASE WHEN orderNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM shop_orders) t
UNION ALL
SELECT 'duplicate_key_check' AS report, CAST(table_name AS VARCHAR) AS key, 'distinct_keys' AS measure, CAST(distinct_keys AS DOUBLE) AS value FROM (SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT customerNumber) + max(CASE WHEN customerNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT customerNumber) - max(CASE WHEN customerNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicates
FROM customers
UNION ALL
SELECT 'shop_orders', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT orderNumber) + max(CASE WHEN orderNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(count(*) - count(DISTINCT orderNumber) - max(CASE WHEN orderNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM shop_orders) t
UNION ALL
SELECT 'duplicate_key_check' AS report, CAST(table_name AS VARCHAR) AS key, 'duplicates' AS measure, CAST(duplicates AS DOUBLE) AS value FROM (SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT customerNumber) + max(CASE WHEN customerNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT customerNumber) - max(CASE WHEN customerNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicates
FROM customers
UNION ALL
SELECT 'shop_orders', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT orderNumber) + max(CASE WHEN orderNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(count(*) - count(DISTINCT orderNumber) - max(CASE WHEN orderNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM shop_orders) t
UNION ALL
SELECT 'customers_by_segment' AS report, CAST(customerSegment AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT customerSegment, CAST(count(*) AS BIGINT) AS count
FROM cus
GROUP BY customerSegment
ORDER BY count DESC, customerSegment ASC NULLS LAST) t
UNION ALL
SELECT 'top_countries' AS report, CAST(country AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT country, CAST(count(*) AS BIGINT) AS count
FROM cus
GROUP BY country
ORDER BY count DESC, country ASC NULLS LAST
LIMIT 10) t
UNION ALL
SELECT 'orders_by_status' AS report, CAST(status AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT status, CAST(count(*) AS BIGINT) AS count
FROM cur
GROUP BY status
ORDER BY count DESC, status ASC NULLS LAST) t
UNION ALL
SELECT 'orders_by_payment' AS report, CAST(paymentMethod AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT paymentMethod, CAST(count(*) AS BIGINT) AS count
FROM cur
GROUP BY paymentMethod
ORDER BY count DESC, paymentMethod ASC NULLS LAST) t
UNION ALL
SELECT 'products_by_category' AS report, CAST(productCategory AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (SELECT productCategory, CAST(count(*) AS BIGINT) AS count
FROM products
GROUP BY productCategory
ORDER BY count DESC, productCategory ASC NULLS LAST) t
UNION ALL
SELECT 'order_amount_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'order_count' AS measure, CAST(order_count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, min(totalAmount) AS mn, max(totalAmount) AS mx, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT CAST(n AS BIGINT) AS order_count, mn AS min_amount, mx AS max_amount,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_amount, CAST(s AS DOUBLE) / 100 AS total_revenue
FROM a) t
UNION ALL
SELECT 'order_amount_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'min_amount' AS measure, CAST(min_amount AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, min(totalAmount) AS mn, max(totalAmount) AS mx, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT CAST(n AS BIGINT) AS order_count, mn AS min_amount, mx AS max_amount,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_amount, CAST(s AS DOUBLE) / 100 AS total_revenue
FROM a) t
UNION ALL
SELECT 'order_amount_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'max_amount' AS measure, CAST(max_amount AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, min(totalAmount) AS mn, max(totalAmount) AS mx, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT CAST(n AS BIGINT) AS order_count, mn AS min_amount, mx AS max_amount,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_amount, CAST(s AS DOUBLE) / 100 AS total_revenue
FROM a) t
UNION ALL
SELECT 'order_amount_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'avg_amount' AS measure, CAST(avg_amount AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, min(totalAmount) AS mn, max(totalAmount) AS mx, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT CAST(n AS BIGINT) AS order_count, mn AS min_amount, mx AS max_amount,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_amount, CAST(s AS DOUBLE) / 100 AS total_revenue
FROM a) t
UNION ALL
SELECT 'order_amount_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'total_revenue' AS measure, CAST(total_revenue AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, min(totalAmount) AS mn, max(totalAmount) AS mx, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT CAST(n AS BIGINT) AS order_count, mn AS min_amount, mx AS max_amount,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_amount, CAST(s AS DOUBLE) / 100 AS total_revenue
FROM a) t
UNION ALL
SELECT 'credit_by_segment' AS report, CAST(customerSegment AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers),
agg AS (
  SELECT customerSegment, count(creditLimit) AS n, sum(CAST(CAST(creditLimit AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s, max(creditLimit) AS mx
  FROM cus GROUP BY customerSegment
)
SELECT customerSegment, CAST(n AS BIGINT) AS count,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_credit,
       CAST(CAST(mx AS DECIMAL(18,2)) AS DOUBLE) AS max_credit
FROM agg
ORDER BY avg_credit DESC NULLS LAST, customerSegment ASC NULLS LAST) t
UNION ALL
SELECT 'credit_by_segment' AS report, CAST(customerSegment AS VARCHAR) AS key, 'avg_credit' AS measure, CAST(avg_credit AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers),
agg AS (
  SELECT customerSegment, count(creditLimit) AS n, sum(CAST(CAST(creditLimit AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s, max(creditLimit) AS mx
  FROM cus GROUP BY customerSegment
)
SELECT customerSegment, CAST(n AS BIGINT) AS count,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_credit,
       CAST(CAST(mx AS DECIMAL(18,2)) AS DOUBLE) AS max_credit
FROM agg
ORDER BY avg_credit DESC NULLS LAST, customerSegment ASC NULLS LAST) t
UNION ALL
SELECT 'credit_by_segment' AS report, CAST(customerSegment AS VARCHAR) AS key, 'max_credit' AS measure, CAST(max_credit AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers),
agg AS (
  SELECT customerSegment, count(creditLimit) AS n, sum(CAST(CAST(creditLimit AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s, max(creditLimit) AS mx
  FROM cus GROUP BY customerSegment
)
SELECT customerSegment, CAST(n AS BIGINT) AS count,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_credit,
       CAST(CAST(mx AS DECIMAL(18,2)) AS DOUBLE) AS max_credit
FROM agg
ORDER BY avg_credit DESC NULLS LAST, customerSegment ASC NULLS LAST) t
UNION ALL
SELECT 'product_price_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'min_buyPrice' AS measure, CAST(min_buyPrice AS DOUBLE) AS value FROM (WITH a AS (
  SELECT min(buyPrice) AS mnb, max(buyPrice) AS mxb, sum(CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sb, count(buyPrice) AS nb,
         min(MSRP) AS mnm, max(MSRP) AS mxm, sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sm, count(MSRP) AS nm
  FROM products
)
SELECT CAST(CAST(mnb AS DECIMAL(18,2)) AS DOUBLE) AS min_buyPrice, CAST(CAST(mxb AS DECIMAL(18,2)) AS DOUBLE) AS max_buyPrice,
       CAST(sign(sb) * ((2 * abs(sb) + nb) // (2 * NULLIF(nb, 0))) AS DOUBLE) / 100 AS avg_buyPrice,
       CAST(CAST(mnm AS DECIMAL(18,2)) AS DOUBLE) AS min_MSRP, CAST(CAST(mxm AS DECIMAL(18,2)) AS DOUBLE) AS max_MSRP,
       CAST(sign(sm) * ((2 * abs(sm) + nm) // (2 * NULLIF(nm, 0))) AS DOUBLE) / 100 AS avg_MSRP
FROM a) t
UNION ALL
SELECT 'product_price_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'max_buyPrice' AS measure, CAST(max_buyPrice AS DOUBLE) AS value FROM (WITH a AS (
  SELECT min(buyPrice) AS mnb, max(buyPrice) AS mxb, sum(CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sb, count(buyPrice) AS nb,
         min(MSRP) AS mnm, max(MSRP) AS mxm, sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sm, count(MSRP) AS nm
  FROM products
)
SELECT CAST(CAST(mnb AS DECIMAL(18,2)) AS DOUBLE) AS min_buyPrice, CAST(CAST(mxb AS DECIMAL(18,2)) AS DOUBLE) AS max_buyPrice,
       CAST(sign(sb) * ((2 * abs(sb) + nb) // (2 * NULLIF(nb, 0))) AS DOUBLE) / 100 AS avg_buyPrice,
       CAST(CAST(mnm AS DECIMAL(18,2)) AS DOUBLE) AS min_MSRP, CAST(CAST(mxm AS DECIMAL(18,2)) AS DOUBLE) AS max_MSRP,
       CAST(sign(sm) * ((2 * abs(sm) + nm) // (2 * NULLIF(nm, 0))) AS DOUBLE) / 100 AS avg_MSRP
FROM a) t
UNION ALL
SELECT 'product_price_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'avg_buyPrice' AS measure, CAST(avg_buyPrice AS DOUBLE) AS value FROM (WITH a AS (
  SELECT min(buyPrice) AS mnb, max(buyPrice) AS mxb, sum(CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sb, count(buyPrice) AS nb,
         min(MSRP) AS mnm, max(MSRP) AS mxm, sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sm, count(MSRP) AS nm
  FROM products
)
SELECT CAST(CAST(mnb AS DECIMAL(18,2)) AS DOUBLE) AS min_buyPrice, CAST(CAST(mxb AS DECIMAL(18,2)) AS DOUBLE) AS max_buyPrice,
       CAST(sign(sb) * ((2 * abs(sb) + nb) // (2 * NULLIF(nb, 0))) AS DOUBLE) / 100 AS avg_buyPrice,
       CAST(CAST(mnm AS DECIMAL(18,2)) AS DOUBLE) AS min_MSRP, CAST(CAST(mxm AS DECIMAL(18,2)) AS DOUBLE) AS max_MSRP,
       CAST(sign(sm) * ((2 * abs(sm) + nm) // (2 * NULLIF(nm, 0))) AS DOUBLE) / 100 AS avg_MSRP
FROM a) t
UNION ALL
SELECT 'product_price_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'min_MSRP' AS measure, CAST(min_MSRP AS DOUBLE) AS value FROM (WITH a AS (
  SELECT min(buyPrice) AS mnb, max(buyPrice) AS mxb, sum(CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sb, count(buyPrice) AS nb,
         min(MSRP) AS mnm, max(MSRP) AS mxm, sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sm, count(MSRP) AS nm
  FROM products
)
SELECT CAST(CAST(mnb AS DECIMAL(18,2)) AS DOUBLE) AS min_buyPrice, CAST(CAST(mxb AS DECIMAL(18,2)) AS DOUBLE) AS max_buyPrice,
       CAST(sign(sb) * ((2 * abs(sb) + nb) // (2 * NULLIF(nb, 0))) AS DOUBLE) / 100 AS avg_buyPrice,
       CAST(CAST(mnm AS DECIMAL(18,2)) AS DOUBLE) AS min_MSRP, CAST(CAST(mxm AS DECIMAL(18,2)) AS DOUBLE) AS max_MSRP,
       CAST(sign(sm) * ((2 * abs(sm) + nm) // (2 * NULLIF(nm, 0))) AS DOUBLE) / 100 AS avg_MSRP
FROM a) t
UNION ALL
SELECT 'product_price_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'max_MSRP' AS measure, CAST(max_MSRP AS DOUBLE) AS value FROM (WITH a AS (
  SELECT min(buyPrice) AS mnb, max(buyPrice) AS mxb, sum(CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sb, count(buyPrice) AS nb,
         min(MSRP) AS mnm, max(MSRP) AS mxm, sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sm, count(MSRP) AS nm
  FROM products
)
SELECT CAST(CAST(mnb AS DECIMAL(18,2)) AS DOUBLE) AS min_buyPrice, CAST(CAST(mxb AS DECIMAL(18,2)) AS DOUBLE) AS max_buyPrice,
       CAST(sign(sb) * ((2 * abs(sb) + nb) // (2 * NULLIF(nb, 0))) AS DOUBLE) / 100 AS avg_buyPrice,
       CAST(CAST(mnm AS DECIMAL(18,2)) AS DOUBLE) AS min_MSRP, CAST(CAST(mxm AS DECIMAL(18,2)) AS DOUBLE) AS max_MSRP,
       CAST(sign(sm) * ((2 * abs(sm) + nm) // (2 * NULLIF(nm, 0))) AS DOUBLE) / 100 AS avg_MSRP
FROM a) t
UNION ALL
SELECT 'product_price_stats' AS report, CAST(NULL AS VARCHAR) AS key, 'avg_MSRP' AS measure, CAST(avg_MSRP AS DOUBLE) AS value FROM (WITH a AS (
  SELECT min(buyPrice) AS mnb, max(buyPrice) AS mxb, sum(CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sb, count(buyPrice) AS nb,
         min(MSRP) AS mnm, max(MSRP) AS mxm, sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sm, count(MSRP) AS nm
  FROM products
)
SELECT CAST(CAST(mnb AS DECIMAL(18,2)) AS DOUBLE) AS min_buyPrice, CAST(CAST(mxb AS DECIMAL(18,2)) AS DOUBLE) AS max_buyPrice,
       CAST(sign(sb) * ((2 * abs(sb) + nb) // (2 * NULLIF(nb, 0))) AS DOUBLE) / 100 AS avg_buyPrice,
       CAST(CAST(mnm AS DECIMAL(18,2)) AS DOUBLE) AS min_MSRP, CAST(CAST(mxm AS DECIMAL(18,2)) AS DOUBLE) AS max_MSRP,
       CAST(sign(sm) * ((2 * abs(sm) + nm) // (2 * NULLIF(nm, 0))) AS DOUBLE) / 100 AS avg_MSRP
FROM a) t
UNION ALL
SELECT 'summary_from_orders' AS report, CAST(Metric AS VARCHAR) AS key, 'Value' AS measure, CAST(Value AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1),
a AS (SELECT count(totalAmount) AS n, sum(CAST(CAST(totalAmount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s FROM cur)
SELECT 'Total Customers' AS Metric, CAST((SELECT count(DISTINCT customerNumber) FROM customers) AS DOUBLE) AS Value
UNION ALL SELECT 'Total Products', CAST((SELECT count(*) FROM products) AS DOUBLE)
UNION ALL SELECT 'Total Orders', CAST((SELECT count(DISTINCT orderNumber) FROM shop_orders) AS DOUBLE)
UNION ALL SELECT 'Total Revenue', CAST(s AS DOUBLE) / 100 FROM a
UNION ALL SELECT 'Average Order Value', CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 FROM a) t
UNION ALL
SELECT 'top_country_by_credit' AS report, CAST(country AS VARCHAR) AS key, 'totalCreditLimit' AS measure, CAST(totalCreditLimit AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers)
SELECT country, CAST(sum(CAST(CAST(creditLimit AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS DOUBLE) / 100 AS totalCreditLimit
FROM cus
GROUP BY country
ORDER BY totalCreditLimit DESC NULLS LAST, country ASC NULLS LAST
LIMIT 1) t
UNION ALL
SELECT 'most_common_status' AS report, CAST(status AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT status, CAST(count(*) AS BIGINT) AS count
FROM cur
GROUP BY status
ORDER BY count DESC, status ASC NULLS LAST
LIMIT 1) t
UNION ALL
SELECT 'top_category_by_stock' AS report, CAST(productCategory AS VARCHAR) AS key, 'totalStock' AS measure, CAST(totalStock AS DOUBLE) AS value FROM (SELECT productCategory, CAST(sum(quantityInStock) AS BIGINT) AS totalStock
FROM products GROUP BY productCategory
ORDER BY totalStock DESC NULLS LAST, productCategory ASC NULLS LAST LIMIT 1) t
UNION ALL
SELECT 'enterprise_share' AS report, CAST(Metric AS VARCHAR) AS key, 'Value' AS measure, CAST(Value AS DOUBLE) AS value FROM (WITH cus AS (SELECT DISTINCT * FROM customers),
agg AS (SELECT count(*) AS total, count(*) FILTER (WHERE customerSegment = 'Enterprise') AS seg FROM cus)
SELECT 'Total Customers' AS Metric, CAST(total AS DOUBLE) AS Value FROM agg
UNION ALL SELECT 'Enterprise Customers', CAST(seg AS DOUBLE) FROM agg
UNION ALL SELECT 'Enterprise Percentage', CAST(seg AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100 FROM agg) t
UNION ALL
SELECT 'orders_by_month' AS report, CAST(orderMonth AS VARCHAR) AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM (WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY ingestedAt DESC) = 1)
SELECT CAST(month(orderDate) AS INTEGER) AS orderMonth, CAST(count(*) AS BIGINT) AS count
FROM cur GROUP BY 1 ORDER BY 1 ASC NULLS LAST) t
