-- Per landed file: entry count when well-formed, and whether it is loaded,
-- skipped as empty, or rejected as malformed.
WITH f AS (
  SELECT file_key, content,
         json_valid(content) AND json_type(content) = 'OBJECT'
           AND coalesce(list_bool_and(list_transform(json_extract(content, '$.*'), lambda v: json_type(v) = 'OBJECT')),
                        true) AS ok
  FROM snapshot_files)
SELECT file_key,
       CASE WHEN ok THEN CAST(len(json_keys(content)) AS BIGINT) END AS n_entries,
       CASE WHEN length(content) = 0 OR (ok AND len(json_keys(content)) = 0) THEN 'skip'
            WHEN NOT ok THEN 'reject' ELSE 'load' END AS action
FROM f
