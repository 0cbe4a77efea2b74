-- Ticker-days in the price file with more than one distinct bar.
WITH c AS (SELECT ticker, open, close, adj_close, low, high, volume, date, count(*) AS copies
           FROM prices GROUP BY ALL)
SELECT ticker, date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(close) AS min_close, max(close) AS max_close
FROM c GROUP BY ticker, date HAVING count(*) > 1
