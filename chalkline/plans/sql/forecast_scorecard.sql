-- uses: settled_forecasts
SELECT forecaster, count(*) AS settled, avg((home_prob - home_win) ** 2) AS brier,
       avg(-ln(if(home_win = 1, held, 1 - held))) AS log_loss,
       (SELECT avg((sign(w.home_prob - l.home_prob) + 1) / 2)
        FROM settled_forecasts w JOIN settled_forecasts l USING (forecaster)
        WHERE forecaster = f.forecaster AND w.home_win = 1 AND l.home_win = 0) AS auc
FROM (SELECT *, least(greatest(home_prob, 1e-7), 1 - 1e-7) AS held FROM settled_forecasts) f
GROUP BY forecaster
