-- Export lines that cannot be parsed, unchanged, with the first failed check.
WITH c AS (
  SELECT file, line_no, value, trim(regexp_replace(value, '\r$', '')) AS clean FROM quote_lines),
f AS (SELECT *, string_split(clean, ',') AS x FROM c
      WHERE clean <> ',ticker,name,sector,industry,open,close,low,high,volume,date'),
r AS (
  SELECT file, line_no, value AS line,
    CASE WHEN len(x) < 11 THEN 'too_few_columns'
         WHEN NOT (regexp_full_match(x[1], '-?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
               AND regexp_full_match(x[10], '-?[0-9]+') AND TRY_CAST(x[10] AS BIGINT) IS NOT NULL
               AND regexp_full_match(x[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[6] AS DOUBLE))
               AND regexp_full_match(x[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[7] AS DOUBLE))
               AND regexp_full_match(x[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[8] AS DOUBLE))
               AND regexp_full_match(x[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x[9] AS DOUBLE)))
              THEN 'bad_number'
         WHEN NOT (regexp_full_match(x[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(x[11], '%Y-%m-%d') IS NOT NULL)
              THEN 'bad_date'
    END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
