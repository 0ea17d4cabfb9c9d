-- uses: listing_edges
SELECT event_id, league_id, commence_time, COLUMNS('_(team|team_abbr|odds|prob|edge)$')
FROM listing_edges
WHERE newest
