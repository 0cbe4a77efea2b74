-- Every quote row with its position 1..n by ticker, name, date and the other columns.
SELECT row_number() OVER (ORDER BY ticker NULLS FIRST, name NULLS FIRST, date NULLS FIRST, row_id NULLS FIRST,
        sector NULLS FIRST, industry NULLS FIRST, open NULLS FIRST, close NULLS FIRST, low NULLS FIRST,
        high NULLS FIRST, volume NULLS FIRST) AS position,
       row_id, ticker, name, sector, industry, open, close, low, high, volume, date
FROM quotes
