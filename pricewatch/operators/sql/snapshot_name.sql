-- Product prefix and crawl timestamp read back from each snapshot file name.
WITH f AS (
  SELECT file_key, regexp_extract(file_key, '[^/]*$') AS file_name FROM snapshot_files),
t AS (
  SELECT file_key, split_part(file_name, '_', 1) AS prefix,
         CASE WHEN strpos(file_name, '_') > 0 AND ends_with(file_name, '.json')
              THEN substr(file_name, strpos(file_name, '_') + 1, length(file_name) - strpos(file_name, '_') - 5)
         END AS st
  FROM f)
SELECT file_key, prefix,
       CASE WHEN regexp_full_match(st, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(st, '%Y-%m-%d-%H-%M-%S')
            WHEN regexp_full_match(st, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6}')
                 THEN try_strptime(st, '%Y-%m-%d-%H%M%S') END AS stamp
FROM t
