-- Per UTC load day of new rows: rows, payloads appended (first candidate day, never
-- loaded), candidates skipped, rows left new.
WITH new_rows AS (
  SELECT movies, CAST(timezone('UTC', ingesttime) AS DATE) AS run_date
  FROM movie_bronze WHERE status = 'new'
), cand AS (
  SELECT DISTINCT run_date, movies FROM new_rows WHERE movies.RunTime IS NOT NULL
), firsts AS (
  SELECT movies, min(run_date) AS run_date FROM cand GROUP BY movies
), loaded AS (
  SELECT DISTINCT movies FROM movie_bronze WHERE status = 'loaded'
), app AS (
  SELECT run_date, count(*) AS appended FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.movies IS NOT DISTINCT FROM f.movies)
  GROUP BY run_date
), inputs AS (
  SELECT run_date, count(*) AS new_rows,
         count(*) FILTER (WHERE movies.RunTime IS NULL) AS left_new
  FROM new_rows GROUP BY run_date
), cands AS (SELECT run_date, count(*) AS n FROM cand GROUP BY run_date)
SELECT i.run_date, i.new_rows::BIGINT AS new_rows, coalesce(a.appended, 0)::BIGINT AS appended,
       (coalesce(c.n, 0) - coalesce(a.appended, 0))::BIGINT AS skipped,
       i.left_new::BIGINT AS left_new
FROM inputs i LEFT JOIN cands c USING (run_date) LEFT JOIN app a USING (run_date)
ORDER BY run_date
