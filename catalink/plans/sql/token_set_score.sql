-- Token-set score of every distinct credit pair meeting on an exact title.
WITH {{_scored}}
SELECT DISTINCT composer, writers, score FROM scored
WHERE composer IS NOT NULL AND writers IS NOT NULL
