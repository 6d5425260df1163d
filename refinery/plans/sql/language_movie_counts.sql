-- Distinct ids and payloads per original language among new rows.
WITH payloads AS (SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new')
SELECT movies.OriginalLanguage AS OriginalLanguage,
       count(DISTINCT TRY_CAST(movies.Id AS INTEGER))::BIGINT AS movies,
       count(*)::BIGINT AS payloads
FROM payloads GROUP BY ALL
