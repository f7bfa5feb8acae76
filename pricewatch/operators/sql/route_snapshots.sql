-- Landed snapshot files routed by name prefix.
WITH f AS (
  SELECT file_key, regexp_extract(file_key, '[^/]*$') AS file_name FROM snapshot_files),
p AS (
  SELECT file_key, file_name,
         CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 1) END AS prefix FROM f),
j AS (
  SELECT p.*, l.line_id AS l_line, l.product AS l_product, l.target_table AS l_target,
         l.prefix AS l_prefix FROM p LEFT JOIN product_lines l ON l.prefix = p.prefix),
r AS (
  SELECT *, CASE WHEN NOT ends_with(file_name, '.json') THEN 'not_json'
                 WHEN l_prefix IS NULL THEN 'unknown_prefix'
                 WHEN l_target IS NULL THEN 'no_target' END AS reason FROM j)
SELECT file_key, file_name, prefix,
       CASE WHEN reason IS NULL THEN l_line END AS line_id,
       CASE WHEN reason IS NULL THEN l_product END AS product,
       CASE WHEN reason IS NULL THEN l_target END AS target_table, reason
FROM r
