-- Per feed file (name contains 'movie_'): readable, records, distinct and missing ids.
WITH f AS (
  SELECT file_path, body,
         coalesce(json_valid(body), false)
           AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS readable
  FROM movie_files WHERE contains(regexp_extract(file_path, '[^/]*$'), 'movie_')
), recs AS (
  SELECT file_path, readable,
         CASE WHEN readable AND json_type(body, '$.movie') = 'ARRAY'
              THEN CAST(json_extract(body, '$.movie') AS JSON[]) ELSE [] END AS arr
  FROM f
)
SELECT file_path, readable, len(arr)::BIGINT AS records,
       len(list_distinct(list_filter(list_transform(arr, lambda x: TRY_CAST(json_extract_string(x, '$.Id') AS BIGINT)), lambda y: y IS NOT NULL)))::BIGINT AS distinct_ids,
       len(list_filter(arr, lambda x: json_extract_string(x, '$.Id') IS NULL))::BIGINT AS null_ids
FROM recs
