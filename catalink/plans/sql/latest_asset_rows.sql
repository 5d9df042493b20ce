-- Latest export line per asset id with its number of distinct lines.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY exported_at DESC, row_index DESC) AS rn,
         count(DISTINCT row_index) OVER (PARTITION BY asset_id) AS n_rows
  FROM asset_export WHERE asset_id IS NOT NULL
)
SELECT asset_id, row_index, title, writers, asset_type, exported_at AT TIME ZONE 'UTC' AS exported_at, export_month, CAST(n_rows AS BIGINT)
FROM r WHERE rn = 1
