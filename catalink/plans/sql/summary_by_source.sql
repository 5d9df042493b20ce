-- Pairs per catalog delivery source and outcome, every combination present.
WITH {{_scored}}, src AS (SELECT DISTINCT song_id, source_id FROM song_catalog),
o AS (
  SELECT src.source_id, CASE WHEN composer IS NULL OR writers IS NULL THEN 'null_credit'
                             WHEN score >= 85 THEN 'confident' ELSE 'rejected' END AS outcome
  FROM scored JOIN src USING (song_id)
), k AS (
  SELECT source_id, source_name, outcome FROM catalog_sources,
    (VALUES ('confident'), ('null_credit'), ('rejected')) AS v(outcome)
)
SELECT k.source_id, k.source_name, k.outcome, CAST(count(o.outcome) AS BIGINT) AS n_pairs
FROM k LEFT JOIN o ON o.source_id = k.source_id AND o.outcome = k.outcome
GROUP BY k.source_id, k.source_name, k.outcome
