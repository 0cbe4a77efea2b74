WITH members AS (
    SELECT DISTINCT ticker, replace(industry, ',', ' ') AS industry FROM stocks WHERE industry <> 'N/A'
), deliveries AS (
    SELECT DISTINCT ticker, date, close, received_at, delivery_id FROM price_deliveries
), months AS (
    SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM deliveries
), bars AS (
    SELECT month, ticker, date,
           max_by({c: close}, (received_at, delivery_id)) FILTER (received_at < (month + INTERVAL 1 MONTH)::TIMESTAMPTZ).c AS known,
           max_by({c: close}, (received_at, delivery_id)).c AS final
    FROM months JOIN deliveries ON year(date) = year(month) AND date < month + INTERVAL 1 MONTH
    GROUP BY ALL
), tickers AS (
    SELECT month, ticker,
           arg_min(known, date) FILTER (known IS NOT NULL) AS known_first, arg_max(known, date) FILTER (known IS NOT NULL) AS known_last,
           arg_min(final, date) FILTER (final IS NOT NULL) AS final_first, arg_max(final, date) FILTER (final IS NOT NULL) AS final_last,
           count(*) FILTER (known IS DISTINCT FROM final) AS revised, bool_or(date >= month) AS has_bar
    FROM bars GROUP BY ALL
)
SELECT industry, month,
       (sum(known_last) - sum(known_first)) / nullif(sum(known_first), 0) * 100 AS known_change,
       (sum(final_last) - sum(final_first)) / nullif(sum(final_first), 0) * 100 AS final_change,
       sum(revised)::BIGINT AS revised_bars
FROM tickers JOIN members USING (ticker)
GROUP BY industry, month
HAVING bool_or(has_bar)
