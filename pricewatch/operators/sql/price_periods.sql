-- Runs of consecutive days with an unchanged price, per spec.
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_spec_id, start_date
      ORDER BY create_at DESC NULLS LAST, Actual_price DESC NULLS LAST, line_id DESC NULLS LAST,
               shape DESC NULLS LAST, "set" DESC NULLS LAST, day DESC NULLS LAST,
               campaign_price DESC NULLS LAST) AS rn
    FROM price_history WHERE org_spec_id IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag(start_date) OVER w IS NULL
                   OR lag(start_date) OVER w <> start_date - 1
                   OR lag(Actual_price) OVER w IS DISTINCT FROM Actual_price THEN 1 ELSE 0 END AS is_new
  FROM counted WINDOW w AS (PARTITION BY org_spec_id ORDER BY start_date)),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY org_spec_id ORDER BY start_date ROWS UNBOUNDED PRECEDING) AS pid_
  FROM marked)
SELECT org_spec_id, min(start_date) AS valid_from, max(start_date) AS valid_to,
       arg_min(line_id, start_date) AS line_id, arg_min(Actual_price, start_date) AS Actual_price,
       CAST(datediff('day', min(start_date), max(start_date)) + 1 AS BIGINT) AS n_days
FROM numbered GROUP BY org_spec_id, pid_
