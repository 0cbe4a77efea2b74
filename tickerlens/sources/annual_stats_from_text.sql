-- Yearly statistics per stock over the good export lines.
WITH quotes AS (SELECT row_id, ticker, name, sector, industry, open, close, low, high, volume, date FROM (
WITH c AS (
  SELECT file, line_no, trim(regexp_replace(value, '\r$', '')) AS clean FROM quote_lines),
f AS (SELECT file, line_no, clean, string_split(clean, ',') AS x FROM c
      WHERE clean <> ',ticker,name,sector,industry,open,close,low,high,volume,date'),
g AS (
  SELECT * FROM f
  WHERE len(x) >= 11
    AND regexp_full_match(x[1], '-?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(x[10], '-?[0-9]+') AND TRY_CAST(x[10] AS BIGINT) IS NOT NULL
    AND regexp_full_match(x[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[6] AS DOUBLE))
    AND regexp_full_match(x[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[7] AS DOUBLE))
    AND regexp_full_match(x[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[8] AS DOUBLE))
    AND regexp_full_match(x[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[9] AS DOUBLE))
    AND regexp_full_match(x[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(x[11], '%Y-%m-%d') IS NOT NULL)
SELECT file, line_no, CAST(x[1] AS BIGINT) AS row_id, NULLIF(x[2], '') AS ticker, NULLIF(x[3], '') AS name,
       NULLIF(x[4], '') AS sector, NULLIF(x[5], '') AS industry,
       CAST(x[6] AS DOUBLE) AS open, CAST(x[7] AS DOUBLE) AS close, CAST(x[8] AS DOUBLE) AS low,
       CAST(x[9] AS DOUBLE) AS high, CAST(x[10] AS BIGINT) AS volume, CAST(strptime(x[11], '%Y-%m-%d') AS DATE) AS date
FROM g
) parsed),
s AS (
  SELECT ticker, name, CAST(year(date) AS INTEGER) AS year,
         (min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS first_close,
         (max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL)).c AS last_close,
         min(low) AS min_price, max(high) AS max_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(volume) AS n_volumes, count(*) AS n_quotes
  FROM quotes WHERE date IS NOT NULL
  GROUP BY ticker, name, year(date))
SELECT ticker, name, year, first_close, last_close,
       CAST(printf('%.2f', min_price) AS DOUBLE) AS min_price,
       CAST(printf('%.2f', max_price) AS DOUBLE) AS max_price,
       total_volume, n_quotes,
       CAST(printf('%.2f', CASE WHEN first_close = 0 THEN 0.0
                                ELSE ((last_close - first_close) / first_close) * 100 END) AS DOUBLE) AS pct_change,
       CAST(printf('%.2f', total_volume / NULLIF(n_volumes, 0)) AS DOUBLE) AS avg_volume
FROM s
