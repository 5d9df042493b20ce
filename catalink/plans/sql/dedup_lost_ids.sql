-- Light clean (title, composer) groups with several distinct song ids.
WITH {{_scored}}, g AS (
  SELECT title, composer, list_sort(list(DISTINCT song_id)) AS ids FROM (
    SELECT song_id, title,
           CASE WHEN c0 = '' OR c0 IN ('UNKNOWN', 'UNKNOWN WRITER', 'UNKNOWN WRITER (999990)') THEN NULL ELSE c0 END AS composer
    FROM cat_clean WHERE title IS NOT NULL)
  GROUP BY title, composer
)
SELECT title, composer, ids[1] AS kept_id, ids[2:] AS other_ids FROM g WHERE len(ids) >= 2
