-- One row per distinct new payload with a runtime: budget at its floor, genres as ordered pairs.
WITH rows AS (SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new' AND movies.RunTime IS NOT NULL)
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title,
       movies.OriginalLanguage AS OriginalLanguage, CAST(abs(movies.RunTime) AS INTEGER) AS RunTime,
       CASE WHEN movies.Budget IS NOT NULL
            THEN greatest(TRY_CAST(trunc(movies.Budget) AS BIGINT), 1000000) END::BIGINT AS Budget,
       TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue, CAST(movies.Price AS FLOAT) AS Price,
       coalesce(list_sort(list_distinct(list_transform(movies.genres,
           lambda g: {'genre_id': TRY_CAST(g.id AS INTEGER), 'genre_name': g.name})), 'ASC', 'NULLS FIRST'), []) AS genres,
       movies
FROM rows
