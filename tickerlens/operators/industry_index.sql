WITH closes AS (
    SELECT ticker, date, max(close) AS close FROM prices WHERE close > 0 GROUP BY ticker, date
), returns AS (
    SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM closes
), members AS (
    SELECT DISTINCT ticker, replace(industry, ',', ' ') AS industry FROM stocks WHERE industry <> 'N/A'
), days AS (
    SELECT industry, date, count(*) AS tickers, avg(r) AS mean
    FROM returns JOIN members USING (ticker)
    WHERE r IS NOT NULL
    GROUP BY industry, date
)
SELECT industry, date, tickers,
       100 * product(1 + mean) OVER (PARTITION BY industry ORDER BY date) AS index_value
FROM days
