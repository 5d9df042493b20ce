-- Same-title pairs missing a composer, writers or both.
WITH {{_scored}}
SELECT song_id, asset_id, title, composer, writers FROM scored
WHERE composer IS NULL OR writers IS NULL
