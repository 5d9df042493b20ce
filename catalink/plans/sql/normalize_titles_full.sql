-- Raw and fully clean titles per side and id.
WITH t AS (
  SELECT DISTINCT 'catalog' AS side, song_id AS id, title AS raw FROM song_catalog
  UNION ALL
  SELECT DISTINCT 'assets', CAST(row_index AS VARCHAR), title FROM asset_export
)
SELECT side, id, raw,
       nullif(trim(regexp_replace(translate(upper(raw), chr(9) || chr(10) || '"''-|', ''), ' {2,}', ' ', 'g'), ' '), '') AS clean
FROM t
