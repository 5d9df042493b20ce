-- Raw and light-clean credits per side and id.
WITH c AS (
  SELECT DISTINCT 'catalog' AS side, song_id AS id, composer AS raw FROM song_catalog
  UNION ALL
  SELECT DISTINCT 'assets', CAST(row_index AS VARCHAR), writers FROM asset_export
), t AS (SELECT *, trim(replace(upper(raw), '?', ''), ' ' || chr(9) || chr(10)) AS c0 FROM c)
SELECT side, id, raw,
       CASE WHEN c0 = '' OR c0 IN ('UNKNOWN', 'UNKNOWN WRITER', 'UNKNOWN WRITER (999990)') THEN NULL ELSE c0 END AS clean
FROM t
