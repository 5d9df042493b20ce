-- Best outcome per light-prepared song and its number of paired assets.
WITH {{_scored}}, o AS (
  SELECT song_id, asset_id, CASE WHEN composer IS NULL OR writers IS NULL THEN 2
                                 WHEN score >= 85 THEN 1 ELSE 3 END AS rank FROM scored
), per AS (SELECT song_id, min(rank) AS best, count(DISTINCT asset_id) AS n_assets FROM o GROUP BY song_id)
SELECT c.song_id, c.title,
       CASE per.best WHEN 1 THEN 'confident' WHEN 2 THEN 'null_credit' WHEN 3 THEN 'rejected' ELSE 'unmatched' END AS status,
       CAST(coalesce(per.n_assets, 0) AS BIGINT) AS n_assets
FROM cat c LEFT JOIN per USING (song_id)
