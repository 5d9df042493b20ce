-- Light-prepared songs whose title no light-prepared asset carries.
WITH {{_scored}}
SELECT song_id, title, composer FROM cat WHERE title NOT IN (SELECT title FROM ast)
