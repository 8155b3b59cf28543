WITH p AS (
  SELECT productCategory, buyPrice IS NOT NULL AND buyPrice > 0 AND MSRP IS NOT NULL AS ok, MSRP, buyPrice FROM products
)
SELECT productCategory, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS priced,
       avg(MSRP / buyPrice) FILTER (WHERE ok) AS avg_markup,
       (CAST(sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT) - CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) FILTER (WHERE ok) AS DOUBLE) / 100) / NULLIF(count(*) FILTER (WHERE ok), 0) AS avg_margin
FROM p GROUP BY productCategory ORDER BY productCategory ASC NULLS LAST
