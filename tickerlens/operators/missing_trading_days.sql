WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM prices)
), spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM prices GROUP BY ticker
), missing AS (
    SELECT s.ticker, d.date, d.n
    FROM spans s JOIN days d ON d.date BETWEEN s.first_date AND s.last_date
    ANTI JOIN prices p ON p.ticker = s.ticker AND p.date = d.date
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS run FROM missing
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days
FROM runs
GROUP BY ticker, run
