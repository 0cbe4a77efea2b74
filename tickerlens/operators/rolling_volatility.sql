WITH closes AS (
    SELECT ticker, date, max(close) AS close FROM prices WHERE close > 0 GROUP BY ticker, date
), returns AS (
    SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM closes
)
SELECT ticker, date, count(r) OVER recent AS returns, stddev_samp(r) OVER recent AS volatility
FROM returns WHERE r IS NOT NULL
WINDOW recent AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
QUALIFY count(r) OVER recent >= 2
