-- uses: bookmaker_quotes, latest_events
WITH counting AS (
    SELECT event_id, snapshot_id, fetched_at, avg(fair_home_prob) AS consensus
    FROM bookmaker_quotes JOIN latest_events e USING (event_id)
    WHERE fetched_at < e.commence_time
    GROUP BY ALL
)
SELECT event_id, count(*) AS snapshots, min(fetched_at) AS opened_at, max(fetched_at) AS closed_at,
       first(consensus ORDER BY fetched_at, snapshot_id) AS open_prob,
       last(consensus ORDER BY fetched_at, snapshot_id) AS close_prob,
       min(consensus) AS low_prob, max(consensus) AS high_prob, close_prob - open_prob AS movement
FROM counting
GROUP BY event_id
