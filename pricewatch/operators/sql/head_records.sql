-- Leading entries of each well-formed snapshot, in file order, stopping at the
-- first entry whose index exceeds 10.
WITH f AS (SELECT file_key, content, json_keys(content) AS ks FROM snapshot_files
           WHERE json_valid(content) AND json_type(content) = 'OBJECT'
             AND coalesce(list_bool_and(list_transform(json_extract(content, '$.*'),
                                                       lambda v: json_type(v) = 'OBJECT')), true)),
s AS (SELECT *, list_position(list_transform(ks, lambda k: coalesce(TRY_CAST(k AS BIGINT) > 10, false)), true)
                  AS stop FROM f),
e AS (SELECT file_key, content, stop, unnest(ks) AS k, unnest(range(1, len(ks) + 1)) AS p FROM s),
x AS (SELECT file_key, k, json_extract(content, '/' || k) AS r FROM e WHERE stop IS NULL OR stop = 0 OR p < stop)
SELECT file_key,
       CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS idx,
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
FROM x
