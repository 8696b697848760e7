-- Hops and arrival counts for the default (source, target) pairs, one search per source.
WITH RECURSIVE
pairs(source, target) AS (
    VALUES (5306::BIGINT, 14::BIGINT), (14, 5306), (5306, 5306), (14, 3), (3, 27), (27, 14)
),
e AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
reach(source, id, depth) AS (
    SELECT DISTINCT source, source, 0 FROM pairs
    UNION
    SELECT r.source, e.dst, r.depth + 1 FROM reach r JOIN e ON e.src = r.id WHERE r.depth < 10
),
dist AS (SELECT source, id, min(depth) AS distance FROM reach GROUP BY source, id),
arrivals AS (
    SELECT p.source, e.dst AS id, p.distance + 1 AS distance, count(*) AS hits
    FROM e JOIN dist p ON e.src = p.id
    GROUP BY 1, 2, 3
)
SELECT q.source, q.target, d.distance::INTEGER AS distance,
       (CASE WHEN d.distance IS NULL OR d.distance = 0 THEN 0 ELSE coalesce(a.hits, 0) END)::BIGINT AS hits
FROM pairs q
LEFT JOIN dist d ON d.source = q.source AND d.id = q.target
LEFT JOIN arrivals a ON a.source = q.source AND a.id = q.target AND a.distance = d.distance
