-- Distinct new payloads with a NULL or empty genre list.
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title, movies
FROM (SELECT DISTINCT movies FROM movie_bronze
      WHERE status = 'new' AND (movies.genres IS NULL OR len(movies.genres) = 0))
