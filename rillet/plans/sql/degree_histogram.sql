-- How many ids have each degree.
WITH degrees AS (SELECT id, sum(len(neighbors))::BIGINT AS degree FROM adjacency GROUP BY id) SELECT degree, count(*)::BIGINT AS vertices FROM degrees GROUP BY degree ORDER BY degree
