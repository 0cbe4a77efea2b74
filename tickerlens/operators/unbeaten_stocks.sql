WITH days AS (
    SELECT ticker, year(date)::INT AS year, date, max(close) AS close, max(volume) AS volume FROM prices WHERE close > 0 GROUP BY ticker, date
), peaks AS (
    SELECT *, max(close) OVER (PARTITION BY ticker, year ORDER BY date) AS peak FROM days
), measures AS (
    SELECT year, ticker, ((arg_max(close, date) - arg_min(close, date)) / arg_min(close, date)) * 100 AS pct_change,
           min(((close - peak) / peak) * 100) AS worst_fall_pct, sum(volume)::BIGINT AS total_volume
    FROM peaks GROUP BY year, ticker HAVING sum(volume) IS NOT NULL
)
SELECT * FROM measures m WHERE NOT EXISTS (
    SELECT 1 FROM measures o WHERE o.year = m.year
    AND o.pct_change >= m.pct_change AND o.worst_fall_pct >= m.worst_fall_pct AND o.total_volume >= m.total_volume
    AND (o.pct_change > m.pct_change OR o.worst_fall_pct > m.worst_fall_pct OR o.total_volume > m.total_volume))
