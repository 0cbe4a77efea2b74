WITH once AS (
    SELECT DISTINCT *, CAST(date_trunc('week', date) AS DATE) AS week_start FROM price_deliveries
), bars AS (
    SELECT * FROM once
    WHERE epoch_us(received_at) < (epoch(week_start) + 14 * 86400) * 1000000
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT ticker, week_start,
       arg_min(open, date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, date) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS days
FROM bars GROUP BY ticker, week_start
