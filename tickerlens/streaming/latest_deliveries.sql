-- Current bar per (ticker, date): the latest received delivery, ties to the larger id.
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM price_deliveries),
s AS (SELECT ticker, date,
             max({'r': received_at, 'i': delivery_id, 'open': open, 'close': close, 'adj_close': adj_close,
                  'low': low, 'high': high, 'volume': volume}) AS cur,
             count(*) AS versions
      FROM d GROUP BY ticker, date)
SELECT ticker, date, cur.open AS open, cur.close AS close, cur.adj_close AS adj_close, cur.low AS low,
       cur.high AS high, cur.volume AS volume, cur.i AS delivery_id, cur.r AS received_at, versions
FROM s
