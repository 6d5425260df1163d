-- Distinct new payloads with their original language, highest id first.
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS movie_title,
       movies.OriginalLanguage AS OriginalLanguage, movies
FROM (SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new')
ORDER BY movie_id DESC NULLS LAST
