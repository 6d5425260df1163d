-- Distinct new payloads whose truncated budget or revenue exceeds 2^31 - 1.
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title,
       TRY_CAST(trunc(movies.Budget) AS BIGINT) AS Budget,
       TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue, movies
FROM (SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new')
WHERE trunc(movies.Budget) > 2147483647 OR trunc(movies.Revenue) > 2147483647
