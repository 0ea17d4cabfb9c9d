SELECT * EXCLUDE (bookmakers, outcomes),
       [if(isnan(o.price), NULL, o.price)
        FOR o IN outcomes IF o.name = home_team][1] AS home_decimal_odds,
       [if(isnan(o.price), NULL, o.price)
        FOR o IN outcomes IF o.name = away_team][1] AS away_decimal_odds
FROM (SELECT *, bookmakers[1].markets[1].outcomes AS outcomes FROM odds_events)
