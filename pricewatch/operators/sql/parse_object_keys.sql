-- Bucket, decoded object key, file name and prefix of every notification record.
WITH r AS (
  SELECT event_id, unnest(range(CAST(json_array_length(json_extract(payload, '$.Records')) AS BIGINT))) AS pos,
         payload
  FROM file_events
  WHERE json_valid(payload) AND json_type(payload, '$.Records') = 'ARRAY'),
k AS (
  SELECT event_id, CAST(pos AS INTEGER) AS pos,
         json_extract_string(payload, '$.Records[' || pos || '].s3.bucket.name') AS bucket,
         json_extract_string(payload, '$.Records[' || pos || '].s3.object.key') AS raw_key
  FROM r),
d AS (
  SELECT *, coalesce(try(url_decode(replace(raw_key, '+', '%20'))), raw_key) AS object_key FROM k)
SELECT event_id, pos, bucket, object_key, regexp_extract(object_key, '[^/]*$') AS file_name,
       split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) AS prefix
FROM d
