-- Null-credit pairs by which side lacks a credit.
WITH {{_scored}}, n AS (
  SELECT CASE WHEN composer IS NULL AND writers IS NULL THEN 'both'
              WHEN composer IS NULL THEN 'catalog' ELSE 'platform' END AS missing, song_id, asset_id
  FROM scored WHERE composer IS NULL OR writers IS NULL
)
SELECT k.missing, CAST(count(n.missing) AS BIGINT) AS n_pairs,
       CAST(count(DISTINCT n.song_id) AS BIGINT) AS n_songs, CAST(count(DISTINCT n.asset_id) AS BIGINT) AS n_assets
FROM (VALUES ('catalog'), ('platform'), ('both')) AS k(missing)
LEFT JOIN n ON n.missing = k.missing
GROUP BY k.missing
