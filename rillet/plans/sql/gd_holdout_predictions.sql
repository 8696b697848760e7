-- Gradient-descent ridge predictions for the held-out points.
WITH RECURSIVE split AS (
    SELECT line_no, label, x,
           (('0x' || substr(md5('42:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT % 100) < 80 AS is_train
    FROM points
),
train AS (SELECT * FROM split WHERE is_train),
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
SELECT s.line_no, s.label, m.weight * s.x AS prediction
FROM split s, model m
WHERE NOT s.is_train
