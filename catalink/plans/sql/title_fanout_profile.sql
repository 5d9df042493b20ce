-- Candidate pairs per shared title and their share of all pairs.
WITH {{_scored}}, s AS (SELECT title, count(*) AS n_songs FROM cat GROUP BY title),
a AS (SELECT title, count(*) AS n_assets FROM ast GROUP BY title),
j AS (SELECT s.title, n_songs, n_assets, n_songs * n_assets AS n_pairs FROM s JOIN a USING (title))
SELECT title, CAST(n_songs AS BIGINT), CAST(n_assets AS BIGINT), CAST(n_pairs AS BIGINT),
       n_pairs / (SELECT sum(n_pairs) FROM j) AS share
FROM j
