WITH steps AS (
    SELECT ticker, received_at AS silent_since, received_at + INTERVAL 84 HOURS AS alarm_at,
           lead(received_at) OVER (PARTITION BY ticker ORDER BY received_at) AS resumed_at,
           max(received_at) OVER () AS newest
    FROM (SELECT DISTINCT ticker, received_at FROM price_deliveries)
)
SELECT ticker, silent_since, alarm_at, resumed_at FROM steps WHERE coalesce(resumed_at, newest) > alarm_at
