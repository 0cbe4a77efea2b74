WITH closes AS (
    SELECT ticker, date, max(close) AS close FROM prices WHERE close > 0 GROUP BY ticker, date
), peaks AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM closes
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close < peak ORDER BY date) AS run FROM peaks
), slumps AS (
    SELECT ticker, min(date) AS start, max(date) AS stop FROM runs WHERE close < peak
    GROUP BY ticker, run HAVING bool_or(close <= peak / 2)
), members AS (
    SELECT DISTINCT ticker, replace(industry, ',', ' ') AS industry FROM stocks WHERE industry IS NOT NULL AND industry <> 'N/A'
), known AS (SELECT * FROM slumps JOIN members USING (ticker))
SELECT a.industry, a.ticker AS ticker_a, a.start AS start_a, b.ticker AS ticker_b, b.start AS start_b,
       greatest(a.start, b.start) AS shared_from, least(a.stop, b.stop) AS shared_to
FROM known a JOIN known b ON a.industry = b.industry AND a.ticker < b.ticker AND a.start <= b.stop AND b.start <= a.stop
