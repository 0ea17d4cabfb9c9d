-- Every element of the accepted responses, with its prices and team codes.
-- uses: feed_verdicts
WITH listed AS (
    SELECT response_id, league_id, fetched_at, place,
           element ->> 'id' AS event_id,
           element ->> 'home_team' AS home_team,
           element ->> 'away_team' AS away_team,
           try_cast(element ->> 'commence_time' AS TIMESTAMPTZ) AS commence_time,
           from_json(element -> '$.bookmakers[0].markets[0].outcomes',
                     '[{"name": "VARCHAR", "price": "DOUBLE"}]') AS outcomes
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
          FROM feed_verdicts)
)
SELECT l.* EXCLUDE (outcomes), h.team AS home_team_abbr, a.team AS away_team_abbr,
       [o.price FOR o IN outcomes IF o.name = home_team][1] AS home_decimal_odds,
       [o.price FOR o IN outcomes IF o.name = away_team][1] AS away_decimal_odds,
       event_id || home_team || away_team IS NOT NULL AS complete
FROM listed l
LEFT JOIN teams h ON h.league_id = l.league_id AND h.team_name = home_team
LEFT JOIN teams a ON a.league_id = l.league_id AND a.team_name = away_team
