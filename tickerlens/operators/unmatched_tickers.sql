-- Tickers present in only one of the listing and the price file.
WITH s AS (SELECT ticker, count(*) AS n FROM stocks GROUP BY ticker),
     p AS (SELECT ticker, count(*) AS n FROM prices GROUP BY ticker)
SELECT p.ticker, 'prices_only' AS side, p.n AS n_rows FROM p WHERE p.ticker NOT IN (SELECT ticker FROM s WHERE ticker IS NOT NULL)
UNION ALL
SELECT s.ticker, 'stocks_only' AS side, s.n AS n_rows FROM s WHERE s.ticker NOT IN (SELECT ticker FROM p WHERE ticker IS NOT NULL)
