WITH m AS (SELECT DISTINCT * FROM price_deliveries), v AS (SELECT DISTINCT * FROM vendor_deliveries)
SELECT m.delivery_id, v.delivery_id AS vendor_delivery_id, v.vendor_id, m.ticker, m.date,
       (epoch_us(v.received_at) - epoch_us(m.received_at)) / 1000000 AS delay_seconds,
       v.close - m.close AS close_difference
FROM m LEFT JOIN v ON v.ticker = m.ticker AND v.date = m.date
     AND abs(epoch_us(v.received_at) - epoch_us(m.received_at)) <= 3600 * 1000000::BIGINT
