-- The ten highest yearly total volumes per year, ties to the smaller ticker.
WITH ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(sum(volume) AS BIGINT) AS total_volume
  FROM quotes WHERE date IS NOT NULL GROUP BY ticker, year(date)),
r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_volume DESC, ticker ASC) AS INTEGER) AS rank,
         ticker, total_volume FROM ty WHERE total_volume IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
