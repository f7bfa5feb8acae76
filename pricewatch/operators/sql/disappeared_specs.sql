-- Specs priced the day before the latest day but not on it.
WITH target AS (SELECT max(start_date) AS d FROM price_history),
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_spec_id, start_date
      ORDER BY create_at DESC NULLS LAST, Actual_price DESC NULLS LAST, line_id DESC NULLS LAST,
               shape DESC NULLS LAST, "set" DESC NULLS LAST, day DESC NULLS LAST,
               campaign_price DESC NULLS LAST) AS rn
    FROM price_history WHERE org_spec_id IS NOT NULL) WHERE rn = 1),
today AS (SELECT c.org_spec_id FROM counted c, target t WHERE c.start_date = t.d),
yday AS (SELECT c.* FROM counted c, target t WHERE c.start_date = t.d - 1)
SELECT yday.org_spec_id, yday.line_id,
       CAST(yday.shape AS VARCHAR) || '-' || CAST(yday."set" AS VARCHAR) || '-' || CAST(yday.day AS VARCHAR) AS item_name,
       yday.Actual_price AS last_price
FROM yday WHERE org_spec_id NOT IN (SELECT org_spec_id FROM today)
