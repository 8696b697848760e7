-- Least hop distance and arrival count of every vertex reached from 5306 within 10 hops.
WITH RECURSIVE
e AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
reach(id, depth) AS (
    SELECT 5306::BIGINT, 0
    UNION
    SELECT e.dst, r.depth + 1 FROM reach r JOIN e ON e.src = r.id WHERE r.depth < 10
),
dist AS (SELECT id, min(depth) AS distance FROM reach GROUP BY id),
arrivals AS (
    SELECT e.dst AS id, p.distance + 1 AS distance, count(*) AS hits
    FROM e JOIN dist p ON e.src = p.id
    GROUP BY 1, 2
),
found AS (
    SELECT d.id, d.distance::INTEGER AS distance, coalesce(a.hits, 0)::BIGINT AS hits
    FROM dist d LEFT JOIN arrivals a ON a.id = d.id AND a.distance = d.distance
)
SELECT id, distance, hits FROM found
