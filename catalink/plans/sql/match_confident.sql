-- Same-title pairs with both credits and a score of at least 85.
WITH {{_scored}}
SELECT song_id, asset_id, title, composer, writers FROM scored
WHERE composer IS NOT NULL AND writers IS NOT NULL AND score >= 85
