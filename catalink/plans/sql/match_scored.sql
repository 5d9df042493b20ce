-- Same-title song/asset pairs with the token-set score of their credits.
WITH {{_scored}}
SELECT song_id, asset_id, title, composer, writers, score FROM scored
