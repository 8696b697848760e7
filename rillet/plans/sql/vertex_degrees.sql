-- Total neighbor entries per id.
WITH degrees AS (SELECT id, sum(len(neighbors))::BIGINT AS degree FROM adjacency GROUP BY id) SELECT id, degree FROM degrees
