-- Distinct movies and (movie, title) pairs per genre id and name.
WITH bridge AS (
  SELECT DISTINCT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS title,
         TRY_CAST(g.id AS INTEGER) AS genre_id, g.name AS genre_name
  FROM (SELECT movies, unnest(movies.genres) AS g FROM movie_bronze WHERE status = 'new')
)
SELECT genre_id, genre_name, count(DISTINCT movie_id)::BIGINT AS movies,
       count(*)::BIGINT AS titles
FROM bridge GROUP BY genre_id, genre_name
