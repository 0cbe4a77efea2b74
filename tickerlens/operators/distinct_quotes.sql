-- Each distinct quote row once, with how many copies of it there are.
SELECT row_id, ticker, name, sector, industry, open, close, low, high, volume, date, count(*) AS draws
FROM quotes GROUP BY ALL
