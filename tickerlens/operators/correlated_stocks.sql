WITH closes AS (
    SELECT ticker, date, max(close) AS close FROM prices WHERE close > 0 GROUP BY ticker, date
), returns AS (
    SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM closes
), known AS (SELECT * FROM returns WHERE r IS NOT NULL)
SELECT year(a.date)::INT AS year, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days, corr(a.r, b.r) AS correlation
FROM known a JOIN known b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY 1, 2, 3
HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND corr(a.r, b.r) >= 0.9
