-- Pairs at each score 0..100 and at that score or above.
WITH {{_scored}}, h AS (
  SELECT s.score, count(p.score) AS n_pairs
  FROM range(0, 101) AS s(score) LEFT JOIN scored p ON p.score = s.score
  GROUP BY s.score
)
SELECT CAST(score AS INTEGER) AS score, CAST(n_pairs AS BIGINT) AS n_pairs,
       CAST(sum(n_pairs) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_at_least
FROM h
