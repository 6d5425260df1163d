-- One row per normalized language code of new rows: spellings, rows, distinct payloads.
WITH n AS (
  SELECT movies, movies.OriginalLanguage AS spelling,
         lower(regexp_replace(movies.OriginalLanguage, '^\s+|\s+$', '', 'g')) AS language
  FROM movie_bronze WHERE status = 'new'
)
SELECT language,
       coalesce(list_sort(list(DISTINCT spelling) FILTER (WHERE spelling IS NOT NULL)),
                []::VARCHAR[]) AS variants,
       count(*)::BIGINT AS rows, count(DISTINCT movies)::BIGINT AS payloads
FROM n GROUP BY language
