-- Per export month: distinct export lines, those with a confident catalog match, and the rate.
WITH {{_scored}}, lines AS (
  SELECT DISTINCT row_index, asset_id, export_month,
         nullif(trim(translate(upper(title), '"-|', ''), ' ' || chr(9) || chr(10)), '') AS title,
         trim(replace(upper(writers), '?', ''), ' ' || chr(9) || chr(10)) AS w0
  FROM asset_export
), l AS (
  SELECT row_index, export_month, title,
         CASE WHEN w0 = '' OR w0 IN ('UNKNOWN', 'UNKNOWN WRITER', 'UNKNOWN WRITER (999990)') THEN NULL ELSE w0 END AS writers
  FROM lines WHERE asset_id IS NOT NULL AND title IS NOT NULL
), keys AS (SELECT DISTINCT title, writers FROM l WHERE writers IS NOT NULL),
kp AS (
  SELECT k.title, k.writers, c.composer,
    list_sort(list_distinct(list_filter(regexp_split_to_array(lower(regexp_replace(c.composer, '[^\x00-\x7F]', '', 'g')), '[^a-z0-9_]+'), lambda t: t <> ''))) AS ta,
    list_sort(list_distinct(list_filter(regexp_split_to_array(lower(regexp_replace(k.writers, '[^\x00-\x7F]', '', 'g')), '[^a-z0-9_]+'), lambda t: t <> ''))) AS tb
  FROM keys k JOIN cat c ON c.title = k.title WHERE c.composer IS NOT NULL
), kparts AS (
  SELECT *,
    array_to_string(list_sort(list_filter(ta, lambda t: list_contains(tb, t))), ' ') AS si,
    array_to_string(list_filter(ta, lambda t: NOT list_contains(tb, t)), ' ') AS sa,
    array_to_string(list_filter(tb, lambda t: NOT list_contains(ta, t)), ' ') AS sb
  FROM kp
), kstrs AS (SELECT *, trim(si || ' ' || sa) AS x, trim(si || ' ' || sb) AS y FROM kparts),
km AS (
  SELECT *, CASE WHEN length(x) = 0 OR length(y) = 0 THEN 0 ELSE
      length(repeat('#', length(x)) || array_to_string(list_transform(string_split(y, ''), lambda ch: ch || repeat('#', length(x))), ''))
      - levenshtein(x, repeat('#', length(x)) || array_to_string(list_transform(string_split(y, ''), lambda ch: ch || repeat('#', length(x))), ''))
    END AS m FROM kstrs
), hits AS (
  SELECT DISTINCT title, writers FROM km
  WHERE len(ta) > 0 AND len(tb) > 0 AND round_even(greatest(
         CASE WHEN length(si) = 0 THEN 0 ELSE 200.0 * length(si) / (length(si) + length(x)) END,
         CASE WHEN length(si) = 0 THEN 0 ELSE 200.0 * length(si) / (length(si) + length(y)) END,
         CASE WHEN length(x) = 0 OR length(y) = 0 THEN 0 ELSE 200.0 * m / (length(x) + length(y)) END), 0) >= 85
)
SELECT export_month, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(h.title) AS BIGINT) AS n_matched,
       count(h.title) / count(*) AS rate
FROM l LEFT JOIN hits h ON h.title = l.title AND h.writers = l.writers
GROUP BY export_month
