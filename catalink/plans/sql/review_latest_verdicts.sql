-- Latest verdict per reviewed pair, review count and conflict flag.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY song_id, asset_id ORDER BY reviewed_at DESC, review_id DESC) AS rn,
         count(*) OVER (PARTITION BY song_id, asset_id) AS n_reviews,
         count(DISTINCT verdict) OVER (PARTITION BY song_id, asset_id) AS n_verdicts
  FROM pair_reviews
)
SELECT song_id, asset_id, review_id, verdict, CAST(n_reviews AS BIGINT), n_verdicts > 1 AS conflicting
FROM r WHERE rn = 1
