WITH a AS (
  SELECT sum(CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sb, count(buyPrice) AS nb, sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sm, count(MSRP) AS nm FROM products
)
SELECT CAST(sb AS DOUBLE) / 100 AS totalBuyPrice, (CAST(sb AS DOUBLE) / 100) / NULLIF(nb, 0) AS avgBuyPrice, CAST(sm AS DOUBLE) / 100 AS totalMSRP, (CAST(sm AS DOUBLE) / 100) / NULLIF(nm, 0) AS avgMSRP FROM a
