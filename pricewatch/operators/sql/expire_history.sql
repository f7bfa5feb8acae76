-- History rows on or after the day before the latest day.
SELECT * FROM price_history
WHERE start_date >= (SELECT max(start_date) FROM price_history) - 1
