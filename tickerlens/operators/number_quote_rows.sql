-- Every quote row with a dense number from 0 by ticker, date, row_id and the other columns.
SELECT row_number() OVER (ORDER BY ticker NULLS FIRST, date NULLS FIRST, row_id NULLS FIRST, name NULLS FIRST,
        sector NULLS FIRST, industry NULLS FIRST, close NULLS FIRST, open NULLS FIRST, low NULLS FIRST,
        high NULLS FIRST, volume NULLS FIRST) - 1 AS new_row_id,
       row_id, ticker, name, sector, industry, open, close, low, high, volume, date
FROM quotes
