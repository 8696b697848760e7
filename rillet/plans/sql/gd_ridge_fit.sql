-- Gradient-descent ridge fit on all points with its training error.
WITH RECURSIVE train AS (SELECT * FROM points),
stats AS (SELECT avg(x * x) AS g, avg(x * label) AS c FROM train),
steps(t, w, done) AS (
    SELECT 0, 0.0::DOUBLE, false
    UNION ALL
    SELECT t + 1,
           (1 - 0.01 * (1 / sqrt(t + 1))) * w - (1 / sqrt(t + 1)) * (g * w - c),
           t + 1 > 1 AND abs(((1 - 0.01 * (1 / sqrt(t + 1))) * w - (1 / sqrt(t + 1)) * (g * w - c)) - w)
               < 0.001 * greatest(abs((1 - 0.01 * (1 / sqrt(t + 1))) * w - (1 / sqrt(t + 1)) * (g * w - c)), 1)
    FROM steps, stats
    WHERE NOT done AND t < 100
),
model AS (SELECT w AS weight, t AS iterations FROM steps ORDER BY t DESC LIMIT 1)
SELECT m.weight, m.iterations::INTEGER AS iterations,
       (SELECT avg(power(m.weight * p.x - p.label, 2)) FROM points p) AS mse,
       (SELECT count(*) FROM points)::BIGINT AS n
FROM model m
