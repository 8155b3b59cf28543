WITH a AS (
  SELECT min(buyPrice) AS mnb, max(buyPrice) AS mxb, sum(CAST(CAST(buyPrice AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sb, count(buyPrice) AS nb,
         min(MSRP) AS mnm, max(MSRP) AS mxm, sum(CAST(CAST(MSRP AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS sm, count(MSRP) AS nm
  FROM products
)
SELECT CAST(CAST(mnb AS DECIMAL(18,2)) AS DOUBLE) AS min_buyPrice, CAST(CAST(mxb AS DECIMAL(18,2)) AS DOUBLE) AS max_buyPrice,
       CAST(sign(sb) * ((2 * abs(sb) + nb) // (2 * NULLIF(nb, 0))) AS DOUBLE) / 100 AS avg_buyPrice,
       CAST(CAST(mnm AS DECIMAL(18,2)) AS DOUBLE) AS min_MSRP, CAST(CAST(mxm AS DECIMAL(18,2)) AS DOUBLE) AS max_MSRP,
       CAST(sign(sm) * ((2 * abs(sm) + nm) // (2 * NULLIF(nm, 0))) AS DOUBLE) / 100 AS avg_MSRP
FROM a
