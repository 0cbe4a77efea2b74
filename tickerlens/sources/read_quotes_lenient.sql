-- Every data line with the fixed quote schema; cells that do not parse become NULL.
WITH c AS (SELECT file, line_no, regexp_replace(value, '\r$', '') AS line FROM quote_lines),
f AS (SELECT file, line_no, string_split(line, ',') AS x FROM c
      WHERE line <> ',ticker,name,sector,industry,open,close,low,high,volume,date' AND line <> '')
SELECT file, line_no,
       CASE WHEN regexp_full_match(trim(x[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(x[1]) AS BIGINT) END AS row_id,
       NULLIF(x[2], '') AS ticker, NULLIF(x[3], '') AS name, NULLIF(x[4], '') AS sector, NULLIF(x[5], '') AS industry,
       CASE WHEN regexp_full_match(trim(x[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(x[6]) AS DOUBLE)) THEN TRY_CAST(trim(x[6]) AS DOUBLE) END AS open,
       CASE WHEN regexp_full_match(trim(x[7]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(x[7]) AS DOUBLE)) THEN TRY_CAST(trim(x[7]) AS DOUBLE) END AS close,
       CASE WHEN regexp_full_match(trim(x[8]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(x[8]) AS DOUBLE)) THEN TRY_CAST(trim(x[8]) AS DOUBLE) END AS low,
       CASE WHEN regexp_full_match(trim(x[9]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(x[9]) AS DOUBLE)) THEN TRY_CAST(trim(x[9]) AS DOUBLE) END AS high,
       CASE WHEN regexp_full_match(trim(x[10]), '[+-]?[0-9]+') THEN TRY_CAST(trim(x[10]) AS BIGINT) END AS volume,
       CASE WHEN regexp_full_match(x[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(x[11], '%Y-%m-%d') AS DATE) END AS date
FROM f
