-- Elastic-net fit on the training split with its held-out error.
WITH RECURSIVE split AS (
    SELECT line_no, label, x,
           (('0x' || substr(md5('42:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT % 100) < 80 AS is_train
    FROM points
),
train AS (SELECT * FROM split WHERE is_train),
fit AS (
    SELECT CASE WHEN z > 0 THEN greatest(abs(z) - 0.24, 0) WHEN z < 0 THEN -greatest(abs(z) - 0.24, 0) ELSE 0 END
               / (1 + 0.06 / sy) / sx AS weight, mx, my
    FROM (SELECT covar_pop(x, label) / stddev_pop(x) AS z, stddev_pop(x) AS sx, stddev_pop(label) AS sy,
                 avg(x) AS mx, avg(label) AS my FROM train)
),
model AS (SELECT weight, my - weight * mx AS intercept FROM fit),
test AS (SELECT * FROM split WHERE NOT is_train)
SELECT m.weight, m.intercept,
       (SELECT avg(power(m.intercept + m.weight * t.x - t.label, 2)) FROM test t) AS mse,
       (SELECT count(*) FROM test)::BIGINT AS n
FROM model m
