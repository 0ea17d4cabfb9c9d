-- Each forecast once, with its probability if that is a plain number from 0 to 1.
SELECT DISTINCT forecast_id, event_id, forecaster, issued_at,
       if(regexp_full_match(stated_prob, ' *[-+0-9.eE]+ *')
              AND try_cast(stated_prob AS DOUBLE) BETWEEN 0 AND 1,
          try_cast(stated_prob AS DOUBLE), NULL) AS home_prob
FROM forecasts
