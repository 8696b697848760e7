-- Elastic-net fit on all points with its training error.
WITH train AS (SELECT * FROM points),
fit AS (
    SELECT CASE WHEN z > 0 THEN greatest(abs(z) - 0.24, 0) WHEN z < 0 THEN -greatest(abs(z) - 0.24, 0) ELSE 0 END
               / (1 + 0.06 / sy) / sx AS weight, mx, my
    FROM (SELECT covar_pop(x, label) / stddev_pop(x) AS z, stddev_pop(x) AS sx, stddev_pop(label) AS sy,
                 avg(x) AS mx, avg(label) AS my FROM train)
),
model AS (SELECT weight, my - weight * mx AS intercept FROM fit)
SELECT m.weight, m.intercept, avg(power(m.intercept + m.weight * p.x - p.label, 2)) AS mse, count(*)::BIGINT AS n
FROM points p, model m
GROUP BY m.weight, m.intercept
