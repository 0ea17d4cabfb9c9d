SELECT forecast_id, stated_prob, if(isnan(number), NULL, number * 100) AS percent
FROM (SELECT *, try_cast(stated_prob AS DOUBLE) AS number FROM forecasts)
