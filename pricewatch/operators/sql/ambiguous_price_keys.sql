-- Spec-days whose rows disagree on the actual price (null is a value).
SELECT org_spec_id, start_date, count(*) AS n_rows,
       CAST(count(DISTINCT Actual_price) + max(CASE WHEN Actual_price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_prices,
       min(Actual_price) AS min_price, max(Actual_price) AS max_price
FROM price_history WHERE org_spec_id IS NOT NULL
GROUP BY org_spec_id, start_date
HAVING count(DISTINCT Actual_price) + max(CASE WHEN Actual_price IS NULL THEN 1 ELSE 0 END) > 1
