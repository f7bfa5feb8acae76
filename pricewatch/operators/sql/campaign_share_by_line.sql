-- Per line and day over the latest load of each spec: specs priced, specs on
-- campaign (campaign price below list price), their share and mean discount.
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org_spec_id, start_date
      ORDER BY create_at DESC NULLS LAST, Actual_price DESC NULLS LAST, line_id DESC NULLS LAST,
               shape DESC NULLS LAST, "set" DESC NULLS LAST, day DESC NULLS LAST,
               campaign_price DESC NULLS LAST, List_price DESC NULLS LAST) AS rn
    FROM price_history WHERE org_spec_id IS NOT NULL) WHERE rn = 1)
SELECT line_id, start_date, count(*) AS n_specs,
       count(*) FILTER (WHERE campaign_price < List_price) AS n_campaign,
       count(*) FILTER (WHERE campaign_price < List_price) / count(*) AS campaign_share,
       avg(CASE WHEN campaign_price < List_price
                THEN (List_price - campaign_price) / List_price END) AS mean_discount
FROM counted
GROUP BY line_id, start_date
