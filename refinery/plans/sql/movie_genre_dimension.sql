-- One row per genre id: most frequent normalized name, occurrences, spellings.
WITH e AS (
  SELECT TRY_CAST(g.id AS INTEGER) AS genre_id, g.name AS genre_name,
         lower(regexp_replace(g.name, '^\s+|\s+$', '', 'g')) AS name
  FROM (SELECT unnest(movies.genres) AS g FROM movie_bronze WHERE status = 'new')
  WHERE g.name IS NOT NULL
), per AS (
  SELECT genre_id, name, count(*) AS occurrences, count(DISTINCT genre_name) AS spellings
  FROM e GROUP BY ALL
)
SELECT genre_id, arg_min(name, (-occurrences, name)) AS genre_name,
       sum(occurrences)::BIGINT AS occurrences, sum(spellings)::BIGINT AS spellings
FROM per GROUP BY genre_id
