-- Per trading day: distinct deliveries, bars, and the shortest and longest delay in hours.
SELECT date, count(DISTINCT delivery_id) AS deliveries, count(DISTINCT ticker) AS bars,
       min((epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP))) / 3.6e9) AS min_delay_hours,
       max((epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP))) / 3.6e9) AS max_delay_hours
FROM price_deliveries GROUP BY date
