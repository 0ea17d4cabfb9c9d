SELECT snapshot_id, entry.bookmaker, offer.market,
       [if(isnan(o.price), NULL, o.price)
        FOR o IN offer.outcomes IF o.name = home_team][1] AS home_price,
       [if(isnan(o.price), NULL, o.price)
        FOR o IN offer.outcomes IF o.name = away_team][1] AS away_price
FROM (SELECT *, unnest(entry.markets) AS offer
      FROM (SELECT *, unnest(bookmakers) AS entry FROM odds_events))
