-- Display label shape-quantity-lead time for every history row.
SELECT org_spec_id, start_date,
       CAST(shape AS VARCHAR) || '-' || CAST("set" AS VARCHAR) || '-' || CAST(day AS VARCHAR) AS item_name
FROM price_history
