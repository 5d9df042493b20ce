-- Scored pairs in the original column layout, ratio 0 when a credit is missing.
WITH {{_scored}}
SELECT song_id, CASE WHEN composer IS NULL OR writers IS NULL THEN 0 ELSE score END AS ratio,
       asset_id, title, composer AS catalog_composer, writers AS platform_writers
FROM scored
