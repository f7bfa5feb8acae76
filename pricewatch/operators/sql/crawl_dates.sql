-- Crawl date and the day before, per response.
SELECT response_id, CAST(crawl_ts AS DATE) AS crawl_date, CAST(crawl_ts AS DATE) - 1 AS prev_date
FROM price_responses
