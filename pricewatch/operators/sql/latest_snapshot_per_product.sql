-- The newest routed, well-formed, non-empty snapshot file of each target table.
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
  SELECT n.file_key, n.last_modified, l.target_table, CAST(len(json_keys(n.content)) AS BIGINT) AS n_entries,
         CASE WHEN regexp_full_match(st, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(st, '%Y-%m-%d-%H-%M-%S')
              WHEN regexp_full_match(st, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6}')
                   THEN try_strptime(st, '%Y-%m-%d-%H%M%S') END AS stamp
  FROM n JOIN product_lines l ON l.prefix = n.prefix
  WHERE ends_with(n.file_name, '.json') AND l.target_table IS NOT NULL AND n.ok AND len(json_keys(n.content)) > 0)
SELECT target_table, file_key, stamp, n_entries FROM (
  SELECT *, row_number() OVER (PARTITION BY target_table
                               ORDER BY stamp DESC NULLS LAST, last_modified DESC NULLS LAST, file_key DESC) AS rn
  FROM c) WHERE rn = 1
