-- uses: scaled_values
WITH bins AS (
    SELECT unnest(['-inf'::DOUBLE, -2, -1, -0.5, 0.5, 1, 2]) AS low,
           unnest([-2, -1, -0.5, 0.5, 1, 2, 'inf'::DOUBLE]) AS high
), shares AS (
    SELECT feature,
           (count(*) FILTER (split = 'test' AND z >= low AND z < high) + 1)
               / (count(*) FILTER (split = 'test') + 7) AS t,
           (count(*) FILTER (split != 'test' AND z >= low AND z < high) + 1)
               / (count(*) FILTER (split != 'test') + 7) AS r
    FROM scaled_values, bins
    GROUP BY feature, low
)
SELECT feature, avg(z) AS test_mean, stddev_pop(z) AS test_deviation,
       (SELECT sum((t - r) * ln(t / r)) FROM shares WHERE feature = v.feature) AS stability_index
FROM scaled_values v
WHERE split = 'test'
GROUP BY feature
