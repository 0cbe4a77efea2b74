WITH closes AS (
    SELECT ticker, date, max(close) AS close FROM prices WHERE close > 0 GROUP BY ticker, date
), peaks AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM closes
), falls AS (
    SELECT *, ((close - peak) / peak) * 100 AS fall FROM peaks
), troughs AS (
    SELECT * FROM falls WHERE fall < 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall, date) = 1
)
SELECT t.ticker,
       max(c.date) FILTER (c.date < t.date AND c.close = t.peak) AS peak_date,
       t.peak AS peak_close,
       t.date AS trough_date,
       t.close AS trough_close,
       t.fall AS drawdown_pct,
       min(c.date) FILTER (c.date > t.date AND c.close >= t.peak) AS recovery_date
FROM troughs t JOIN closes c ON c.ticker = t.ticker
GROUP BY t.ticker, t.peak, t.date, t.close, t.fall
