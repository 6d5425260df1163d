-- One row per new row and genre element.
SELECT TRY_CAST(g.id AS INTEGER) AS genre_id, g.name AS genre_name, movies
FROM (SELECT movies, unnest(movies.genres) AS g FROM movie_bronze WHERE status = 'new')
