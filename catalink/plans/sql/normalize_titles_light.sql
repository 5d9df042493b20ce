-- Raw and light-clean titles per side and id.
SELECT DISTINCT 'catalog' AS side, song_id AS id, title AS raw,
       nullif(trim(translate(upper(title), '"-|', ''), ' ' || chr(9) || chr(10)), '') AS clean
FROM song_catalog
UNION ALL
SELECT DISTINCT 'assets', CAST(row_index AS VARCHAR), title,
       nullif(trim(translate(upper(title), '"-|', ''), ' ' || chr(9) || chr(10)), '')
FROM asset_export
