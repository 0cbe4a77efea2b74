-- One row per stock with its yearly statistics as a year-ordered list.
WITH s AS (
  SELECT ticker, name, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
         min(low) AS min_price, max(high) AS max_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(volume) AS n_volumes
  FROM quotes WHERE date IS NOT NULL
  GROUP BY ticker, name, year(date)),
r AS (
  SELECT ticker, name, year,
         CAST(printf('%.2f', CASE WHEN first_close = 0 THEN 0.0
                                  ELSE ((last_close - first_close) / first_close) * 100 END) AS DOUBLE) AS pct,
         CAST(printf('%.2f', min_price) AS DOUBLE) AS min_price,
         CAST(printf('%.2f', max_price) AS DOUBLE) AS max_price,
         CAST(printf('%.2f', total_volume / NULLIF(n_volumes, 0)) AS DOUBLE) AS avg_volume
  FROM s)
SELECT ticker, name,
       list({'year': year, 'stats': {'price_change_percent': pct, 'min_price': min_price,
                                     'max_price': max_price, 'avg_volume': avg_volume}} ORDER BY year) AS yearly_stats
FROM r GROUP BY ticker, name
