-- Each crawl trigger resolved to the product line whose prefix it names.
WITH t AS (
  SELECT run_id,
         CASE WHEN json_valid(trigger) AND json_type(trigger) = 'OBJECT'
              THEN json_extract_string(trigger, '$.TARGET') END AS target_read
  FROM crawl_runs)
SELECT t.run_id, t.target_read, l.line_id, l.product,
       CASE WHEN t.target_read IS NULL THEN 'no_target' WHEN l.line_id IS NULL THEN 'unknown_target' END AS reason
FROM t LEFT JOIN product_lines l ON l.prefix = t.target_read
