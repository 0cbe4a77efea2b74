-- Per (sector, industry, year): ratio-of-sums change, top gainer and most traded stock.
WITH ty AS (
  SELECT sector, industry, ticker, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
         CAST(sum(volume) AS BIGINT) AS total_volume
  FROM quotes WHERE date IS NOT NULL
  GROUP BY sector, industry, ticker, year(date)),
tp AS (
  SELECT *, CASE WHEN first_close = 0 THEN 0.0
                 ELSE ((last_close - first_close) / first_close) * 100 END AS pct_change FROM ty)
SELECT sector, industry, year,
       CASE WHEN sum(first_close) = 0 THEN NULL
            ELSE ((sum(last_close) - sum(first_close)) / sum(first_close)) * 100 END AS industry_pct_change,
       (min({'n': -pct_change, 't': ticker, 'p': pct_change}) FILTER (WHERE pct_change IS NOT NULL)).t AS top_gainer,
       (min({'n': -pct_change, 't': ticker, 'p': pct_change}) FILTER (WHERE pct_change IS NOT NULL)).p AS top_gainer_pct,
       (min({'n': -total_volume, 't': ticker}) FILTER (WHERE total_volume IS NOT NULL)).t AS top_volume_ticker,
       -(min({'n': -total_volume, 't': ticker}) FILTER (WHERE total_volume IS NOT NULL)).n AS top_volume
FROM tp GROUP BY sector, industry, year
