-- Distinct (movie, title, genre id, genre name) of new rows.
SELECT DISTINCT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS movie_title,
       TRY_CAST(g.id AS INTEGER) AS genre_id, g.name AS genre_name
FROM (SELECT movies, unnest(movies.genres) AS g FROM movie_bronze WHERE status = 'new')
