-- uses: bookmaker_quotes
SELECT bookmaker, date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month_start,
       count(*) AS quotes, count(DISTINCT event_id) AS listed_events,
       avg(overround) AS mean_overround, median(overround) AS median_overround
FROM bookmaker_quotes
GROUP BY ALL
