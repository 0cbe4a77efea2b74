-- Every stored line split on commas into the eleven quote columns as text.
WITH f AS (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS x FROM quote_lines)
SELECT x[1] AS row_id, x[2] AS ticker, x[3] AS name, x[4] AS sector, x[5] AS industry,
       x[6] AS open, x[7] AS close, x[8] AS low, x[9] AS high, x[10] AS volume, x[11] AS date
FROM f
