-- Delivery-form code and free-size flag per product line.
SELECT line_id, product, CAST(CASE WHEN product = 'sticker' THEN 82 ELSE 80 END AS BIGINT) AS oid2,
       product IN ('sticker', 'seal_fixed') AS is_variable
FROM product_lines
