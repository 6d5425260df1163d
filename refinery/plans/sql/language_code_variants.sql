-- Language codes as delivered, normalized, with rows and distinct payloads.
SELECT movies.OriginalLanguage AS language,
       lower(regexp_replace(movies.OriginalLanguage, '^\s+|\s+$', '', 'g')) AS normalized,
       count(*)::BIGINT AS rows, count(DISTINCT movies)::BIGINT AS payloads
FROM movie_bronze WHERE status = 'new' GROUP BY ALL
