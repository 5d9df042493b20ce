-- Per song, the best-scoring candidate (ties: smallest asset id, then writers).
WITH {{_scored}}, c AS (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY score DESC, asset_id, writers) AS rn,
         count(*) OVER (PARTITION BY song_id) AS n_candidates
  FROM scored WHERE score IS NOT NULL
)
SELECT song_id, asset_id, writers, score, CAST(n_candidates AS BIGINT) FROM c WHERE rn = 1
