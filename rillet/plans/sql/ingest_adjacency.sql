-- One directed edge per neighbor entry.
SELECT id AS src, unnest(neighbors) AS dst FROM adjacency
