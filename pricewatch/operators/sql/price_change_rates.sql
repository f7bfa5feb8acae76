-- Specs priced, changed and new per line and day after the first day.
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_spec_id, start_date
      ORDER BY create_at DESC NULLS LAST, Actual_price DESC NULLS LAST, line_id DESC NULLS LAST,
               shape DESC NULLS LAST, "set" DESC NULLS LAST, day DESC NULLS LAST,
               campaign_price DESC NULLS LAST) AS rn
    FROM price_history WHERE org_spec_id IS NOT NULL) WHERE rn = 1),
prev AS (
  SELECT c.*, p.Actual_price AS prev_price
  FROM counted c LEFT JOIN counted p
    ON p.org_spec_id = c.org_spec_id AND p.start_date = c.start_date - 1)
SELECT line_id, start_date, count(*) AS n_specs,
       count(*) FILTER (WHERE Actual_price IS DISTINCT FROM coalesce(prev_price, 0)) AS n_changed,
       count(*) FILTER (WHERE prev_price IS NULL) AS n_new,
       count(*) FILTER (WHERE Actual_price IS DISTINCT FROM coalesce(prev_price, 0)) / count(*) AS change_rate
FROM prev
WHERE start_date > (SELECT min(start_date) FROM price_history)
GROUP BY line_id, start_date
