-- Every size x paper x finish of the fixed-option seal crawl, per line.
SELECT l.line_id, s.size_id, p.paper_id, f.finish_id, '47' AS category_id, 'true' AS tax_flag
FROM product_lines l,
     (VALUES ('9001'), ('9002')) s(size_id),
     (VALUES ('152'), ('173')) p(paper_id),
     (VALUES ('1'), ('2')) f(finish_id)
WHERE l.product = 'seal_fixed'
