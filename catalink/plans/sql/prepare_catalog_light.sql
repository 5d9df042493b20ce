-- Light-prepared catalog: smallest song id per clean (title, composer).
WITH {{_scored}}
SELECT song_id, title, composer FROM cat
