-- Yearly size of the merged quotes: rows, distinct row ids, tickers, date span.
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS quotes, count(DISTINCT row_id) AS distinct_rows,
       count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date
FROM quotes WHERE date IS NOT NULL GROUP BY year(date)
