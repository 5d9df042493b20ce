-- Current verdicts against the rule outcome of each reviewed pair.
WITH {{_scored}}, r AS (
  SELECT song_id, asset_id, verdict FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id, asset_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM pair_reviews) WHERE rn = 1
), o AS (
  SELECT song_id, asset_id, min(CASE WHEN composer IS NULL OR writers IS NULL THEN 2
                                    WHEN score >= 85 THEN 1 ELSE 3 END) AS best
  FROM scored GROUP BY song_id, asset_id
), j AS (
  SELECT r.verdict, CASE o.best WHEN 1 THEN 'confident' WHEN 2 THEN 'null_credit' WHEN 3 THEN 'rejected'
                                ELSE 'not_candidate' END AS rule_outcome
  FROM r LEFT JOIN o USING (song_id, asset_id)
), k AS (
  SELECT * FROM (VALUES ('match'), ('no_match'), ('unsure')) AS v(verdict),
                (VALUES ('confident'), ('null_credit'), ('rejected'), ('not_candidate')) AS u(rule_outcome)
)
SELECT k.verdict, k.rule_outcome, CAST(count(j.verdict) AS BIGINT) AS n_pairs
FROM k LEFT JOIN j ON j.verdict = k.verdict AND j.rule_outcome = k.rule_outcome
GROUP BY k.verdict, k.rule_outcome
