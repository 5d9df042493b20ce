-- Light-prepared sides (cat, ast) and every same-title pair with its token-set
-- score (scored), as a list of common table expressions.
-- The LCS length uses the identity LCS(x, y) = len(p) - levenshtein(x, p),
-- where p is y with len(x) '#' characters before, between and after its
-- characters ('#' never occurs in a token string).
cat_clean AS (
  SELECT song_id,
         nullif(trim(translate(upper(title), '"-|', ''), ' ' || chr(9) || chr(10)), '') AS title,
         trim(replace(upper(composer), '?', ''), ' ' || chr(9) || chr(10)) AS c0
  FROM song_catalog WHERE song_id IS NOT NULL
), cat AS (
  SELECT min(song_id) AS song_id, title, composer FROM (
    SELECT song_id, title,
           CASE WHEN c0 = '' OR c0 IN ('UNKNOWN', 'UNKNOWN WRITER', 'UNKNOWN WRITER (999990)') THEN NULL ELSE c0 END AS composer
    FROM cat_clean WHERE title IS NOT NULL)
  GROUP BY title, composer
), ast_clean AS (
  SELECT asset_id,
         nullif(trim(translate(upper(title), '"-|', ''), ' ' || chr(9) || chr(10)), '') AS title,
         trim(replace(upper(writers), '?', ''), ' ' || chr(9) || chr(10)) AS w0
  FROM asset_export WHERE asset_id IS NOT NULL
), ast AS (
  SELECT min(asset_id) AS asset_id, title, writers FROM (
    SELECT asset_id, title,
           CASE WHEN w0 = '' OR w0 IN ('UNKNOWN', 'UNKNOWN WRITER', 'UNKNOWN WRITER (999990)') THEN NULL ELSE w0 END AS writers
    FROM ast_clean WHERE title IS NOT NULL)
  GROUP BY title, writers
), pairs AS (
  SELECT c.song_id, a.asset_id, c.title, c.composer, a.writers,
    list_sort(list_distinct(list_filter(regexp_split_to_array(lower(regexp_replace(c.composer, '[^\x00-\x7F]', '', 'g')), '[^a-z0-9_]+'), lambda t: t <> ''))) AS ta,
    list_sort(list_distinct(list_filter(regexp_split_to_array(lower(regexp_replace(a.writers, '[^\x00-\x7F]', '', 'g')), '[^a-z0-9_]+'), lambda t: t <> ''))) AS tb
  FROM cat c JOIN ast a ON c.title = a.title
), parts AS (
  SELECT *,
    array_to_string(list_sort(list_filter(ta, lambda t: list_contains(tb, t))), ' ') AS si,
    array_to_string(list_filter(ta, lambda t: NOT list_contains(tb, t)), ' ') AS sa,
    array_to_string(list_filter(tb, lambda t: NOT list_contains(ta, t)), ' ') AS sb
  FROM pairs
), strs AS (
  SELECT *, trim(si || ' ' || sa) AS x, trim(si || ' ' || sb) AS y FROM parts
), lcs AS (
  SELECT *,
    CASE WHEN length(x) = 0 OR length(y) = 0 THEN 0 ELSE
      length(repeat('#', length(x)) || array_to_string(list_transform(string_split(y, ''), lambda ch: ch || repeat('#', length(x))), ''))
      - levenshtein(x, repeat('#', length(x)) || array_to_string(list_transform(string_split(y, ''), lambda ch: ch || repeat('#', length(x))), ''))
    END AS m
  FROM strs
),
scored AS (
SELECT song_id, asset_id, title, composer, writers,
  CASE WHEN composer IS NULL OR writers IS NULL THEN NULL
       WHEN len(ta) = 0 OR len(tb) = 0 THEN 0
       ELSE CAST(round_even(greatest(
         CASE WHEN length(si) = 0 THEN 0 ELSE 200.0 * length(si) / (length(si) + length(x)) END,
         CASE WHEN length(si) = 0 THEN 0 ELSE 200.0 * length(si) / (length(si) + length(y)) END,
         CASE WHEN length(x) = 0 OR length(y) = 0 THEN 0 ELSE 200.0 * m / (length(x) + length(y)) END), 0) AS INTEGER)
  END AS score
FROM lcs
)
