-- Every light-prepared song row paired with every light-prepared asset row of equal title.
WITH {{_scored}}
SELECT song_id, asset_id, title, composer, writers FROM scored
