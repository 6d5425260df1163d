-- Occurrences of each (genre id, name) and the number of spellings per id.
WITH e AS (
  SELECT TRY_CAST(g.id AS INTEGER) AS genre_id, g.name AS genre_name
  FROM (SELECT unnest(movies.genres) AS g FROM movie_bronze WHERE status = 'new')
), per_name AS (
  SELECT genre_id, genre_name, count(*)::BIGINT AS occurrences FROM e GROUP BY ALL
), per_id AS (
  SELECT genre_id, count(DISTINCT genre_name)::BIGINT AS spellings FROM e GROUP BY ALL
)
SELECT p.genre_id, p.genre_name, p.occurrences, i.spellings
FROM per_name p JOIN per_id i ON p.genre_id IS NOT DISTINCT FROM i.genre_id
