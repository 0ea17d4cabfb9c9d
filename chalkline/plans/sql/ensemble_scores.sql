-- uses: listing_scores
SELECT event_id, count(*)::INT AS models, avg(home_win_prob) AS mean_prob,
       min(home_win_prob) AS min_prob, max(home_win_prob) AS max_prob,
       count(*) FILTER (home_win_prob > 0.5)::INT AS home_votes,
       bool_or(home_win_prob > 0.5) AND bool_or(home_win_prob < 0.5) AS disputed
FROM listing_scores
WHERE newest
GROUP BY event_id
