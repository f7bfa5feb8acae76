-- One history row per spec and day: the latest load.
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_spec_id, start_date
      ORDER BY create_at DESC NULLS LAST, Actual_price DESC NULLS LAST, line_id DESC NULLS LAST,
               yid DESC NULLS LAST, oid1 DESC NULLS LAST, oid2 DESC NULLS LAST, oid3 DESC NULLS LAST,
               oid4 DESC NULLS LAST, shape DESC NULLS LAST, size DESC NULLS LAST, color DESC NULLS LAST,
               path DESC NULLS LAST, is_variable DESC NULLS LAST, pid DESC NULLS LAST, weight DESC NULLS LAST,
               day DESC NULLS LAST, "set" DESC NULLS LAST, List_price DESC NULLS LAST,
               campaign_price DESC NULLS LAST, end_date DESC NULLS LAST) AS rn
    FROM price_history WHERE org_spec_id IS NOT NULL) WHERE rn = 1)
SELECT line_id, yid, oid1, oid2, oid3, oid4, shape, size, color, path, is_variable, pid, weight, day, "set",
       List_price, campaign_price, Actual_price, start_date, end_date, create_at, org_spec_id
FROM counted
