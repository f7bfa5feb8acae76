-- Daily history rebuilt from the newest snapshot of each line and stamp day:
-- one row per attribute key and day, prices kept only where all entries agree.
WITH f AS (
  SELECT file_key, last_modified, content, regexp_extract(file_key, '[^/]*$') AS file_name FROM snapshot_files),
n AS (
  SELECT *, CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 1) END AS prefix,
         CASE WHEN strpos(file_name, '_') > 0 AND ends_with(file_name, '.json')
              THEN substr(file_name, strpos(file_name, '_') + 1, length(file_name) - strpos(file_name, '_') - 5)
         END AS st,
         json_valid(content) AND json_type(content) = 'OBJECT'
           AND coalesce(list_bool_and(list_transform(json_extract(content, '$.*'), lambda v: json_type(v) = 'OBJECT')),
                        true) AS ok
  FROM f),
c AS (
  SELECT n.file_key, n.last_modified, l.target_table, l.line_id, CAST(len(json_keys(n.content)) AS BIGINT) AS n_entries,
         CASE WHEN regexp_full_match(st, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(st, '%Y-%m-%d-%H-%M-%S')
              WHEN regexp_full_match(st, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6}')
                   THEN try_strptime(st, '%Y-%m-%d-%H%M%S') END AS stamp
  FROM n JOIN product_lines l ON l.prefix = n.prefix
  WHERE ends_with(n.file_name, '.json') AND l.target_table IS NOT NULL AND n.ok AND len(json_keys(n.content)) > 0),
w AS (SELECT line_id, file_key FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id, CAST(stamp AS DATE)
                               ORDER BY stamp DESC NULLS LAST, last_modified DESC NULLS LAST, file_key DESC) AS rn
  FROM c) WHERE rn = 1),
e AS (SELECT w.line_id, w.file_key, s.content, unnest(json_keys(s.content)) AS k
      FROM w JOIN snapshot_files s USING (file_key)),
x AS (SELECT line_id, file_key, k, json_extract(content, '/' || k) AS r FROM e),
rows_ AS (SELECT line_id,
              CASE WHEN json_type(r, '$.yid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.yid') AS BIGINT) END AS yid,
       CASE WHEN json_type(r, '$.oid1') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.oid1') AS BIGINT) END AS oid1,
       CASE WHEN json_type(r, '$.oid2') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.oid2') AS BIGINT) END AS oid2,
       CASE WHEN json_type(r, '$.oid3') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.oid3') AS BIGINT) END AS oid3,
       CASE WHEN json_type(r, '$.oid4') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.oid4') AS BIGINT) END AS oid4,
       CASE WHEN json_type(r, '$.shape') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.shape') AS BIGINT) END AS shape,
       CASE WHEN json_type(r, '$.size') = 'VARCHAR' THEN json_extract_string(r, '$.size') END AS size,
       CASE WHEN json_type(r, '$.color') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.color') AS BIGINT) END AS color,
       CASE WHEN json_type(r, '$.path') = 'VARCHAR' THEN json_extract_string(r, '$.path') END AS path,
       CASE WHEN json_type(r, '$.is_variable') = 'BOOLEAN' THEN CAST(json_extract_string(r, '$.is_variable') AS BOOLEAN) END AS is_variable,
       CASE WHEN json_type(r, '$.pid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.pid') AS BIGINT) END AS pid,
       CASE WHEN json_type(r, '$.weight') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.weight') AS BIGINT) END AS weight,
       CASE WHEN json_type(r, '$.day') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.day') AS BIGINT) END AS day,
       CASE WHEN json_type(r, '$.set') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.set') AS BIGINT) END AS "set",
       CASE WHEN json_type(r, '$.List_price') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.List_price') AS BIGINT) END AS List_price,
       CASE WHEN json_type(r, '$.campaign_price') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.campaign_price') AS BIGINT) END AS campaign_price,
       CASE WHEN json_type(r, '$.Actual_price') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(r, '$.Actual_price') AS BIGINT) END AS Actual_price,
       CASE WHEN json_type(r, '$.start_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(r, '$.start_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(r, '$.start_date'), '%Y-%m-%d') AS DATE) END AS start_date
FROM x),
g AS (
  SELECT line_id, yid, oid1, oid2, oid3, oid4, shape, size, color, path, is_variable, pid, weight, day, "set", start_date, count(*) AS n_rows,
         count(DISTINCT coalesce(CAST(List_price AS VARCHAR), '-') || '|' || coalesce(CAST(campaign_price AS VARCHAR), '-')
               || '|' || coalesce(CAST(Actual_price AS VARCHAR), '-')) AS n_variants,
         min(List_price) AS lp, min(campaign_price) AS cp, min(Actual_price) AS ap
  FROM rows_ GROUP BY line_id, yid, oid1, oid2, oid3, oid4, shape, size, color, path, is_variable, pid, weight, day, "set", start_date)
SELECT line_id, yid, oid1, oid2, oid3, oid4, shape, size, color, path, is_variable, pid, weight, day, "set", start_date, n_rows, n_variants > 1 AS ambiguous,
       CASE WHEN n_variants = 1 THEN lp END AS List_price,
       CASE WHEN n_variants = 1 THEN cp END AS campaign_price,
       CASE WHEN n_variants = 1 THEN ap END AS Actual_price
FROM g
