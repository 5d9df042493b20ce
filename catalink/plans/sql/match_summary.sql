-- Pairs per outcome, all three outcomes present.
WITH {{_scored}}, o AS (
  SELECT CASE WHEN composer IS NULL OR writers IS NULL THEN 'null_credit'
              WHEN score >= 85 THEN 'confident' ELSE 'rejected' END AS outcome FROM scored
)
SELECT k.outcome, CAST(count(o.outcome) AS BIGINT) AS n_pairs
FROM (VALUES ('confident'), ('null_credit'), ('rejected')) AS k(outcome)
LEFT JOIN o ON o.outcome = k.outcome
GROUP BY k.outcome
