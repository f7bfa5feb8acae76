-- One formatted alert line per price change on the latest day.
WITH target AS (SELECT max(start_date) AS d FROM price_history),
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_spec_id, start_date
      ORDER BY create_at DESC NULLS LAST, Actual_price DESC NULLS LAST, line_id DESC NULLS LAST,
               shape DESC NULLS LAST, "set" DESC NULLS LAST, day DESC NULLS LAST,
               campaign_price DESC NULLS LAST) AS rn
    FROM price_history WHERE org_spec_id IS NOT NULL) WHERE rn = 1),
today AS (SELECT c.* FROM counted c, target t WHERE c.start_date = t.d),
yday AS (SELECT c.org_spec_id, c.Actual_price FROM counted c, target t WHERE c.start_date = t.d - 1),
diff AS (
  SELECT today.org_spec_id, today.line_id,
         CAST(today.shape AS VARCHAR) || '-' || CAST(today."set" AS VARCHAR) || '-' || CAST(today.day AS VARCHAR) AS item_name,
         today.Actual_price, yday.Actual_price AS prev_price
  FROM today LEFT JOIN yday USING (org_spec_id))
SELECT org_spec_id, line_id,
       coalesce(item_name, 'None') || ' : ' || CAST(coalesce(prev_price, 0) AS VARCHAR) || ' -> '
         || coalesce(CAST(Actual_price AS VARCHAR), 'None') AS alert_line
FROM diff WHERE Actual_price IS DISTINCT FROM coalesce(prev_price, 0)
