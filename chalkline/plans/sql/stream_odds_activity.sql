SELECT league_id, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
       count(DISTINCT snapshot_id) AS snapshots, count(DISTINCT event_id) AS listed_events,
       count(DISTINCT snapshot_id) FILTER (coalesce(len(bookmakers), 0) = 0) AS without_bookmakers,
       count(DISTINCT snapshot_id) FILTER (fetched_at >= commence_time) AS after_start
FROM odds_events
GROUP BY ALL
