WITH cus AS (SELECT DISTINCT * FROM customers),
agg AS (
  SELECT customerSegment, count(creditLimit) AS n, sum(CAST(CAST(creditLimit AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS s, max(creditLimit) AS mx
  FROM cus GROUP BY customerSegment
)
SELECT customerSegment, CAST(n AS BIGINT) AS count,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * NULLIF(n, 0))) AS DOUBLE) / 100 AS avg_credit,
       CAST(CAST(mx AS DECIMAL(18,2)) AS DOUBLE) AS max_credit
FROM agg
ORDER BY avg_credit DESC NULLS LAST, customerSegment ASC NULLS LAST
