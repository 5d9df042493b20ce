-- Assets confidently matching two or more distinct songs.
WITH {{_scored}}, c AS (
  SELECT DISTINCT asset_id, song_id FROM scored
  WHERE composer IS NOT NULL AND writers IS NOT NULL AND score >= 85
)
SELECT asset_id, CAST(count(*) AS BIGINT) AS n_songs, list_sort(list(song_id)) AS song_ids
FROM c GROUP BY asset_id HAVING count(*) >= 2
