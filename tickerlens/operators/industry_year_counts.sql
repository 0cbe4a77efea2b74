-- Size of each industry-year: distinct tickers, quote rows and distinct row ids.
SELECT sector, industry, CAST(year(date) AS INTEGER) AS year,
       count(DISTINCT ticker) AS tickers, count(*) AS quotes, count(DISTINCT row_id) AS distinct_rows
FROM quotes WHERE date IS NOT NULL GROUP BY sector, industry, year(date)
