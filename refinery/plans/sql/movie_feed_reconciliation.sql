-- Records of each feed file (name contains 'movie_'), and those that bronze holds by value.
WITH f AS (
  SELECT file_path, body, coalesce(json_valid(body), false) AS valid
  FROM movie_files WHERE contains(regexp_extract(file_path, '[^/]*$'), 'movie_')
), a AS (
  SELECT file_path, CASE WHEN valid AND json_type(body, '$.movie') = 'ARRAY'
                         THEN CAST(json_extract(body, '$.movie') AS JSON[]) ELSE [] END AS records
  FROM f
), r AS (
  SELECT file_path, from_json(unnest(records),
    '{"Budget":"DOUBLE","Id":"BIGINT","OriginalLanguage":"VARCHAR","Overview":"VARCHAR","Price":"DOUBLE",
      "Revenue":"DOUBLE","RunTime":"BIGINT","Title":"VARCHAR","genres":[{"id":"BIGINT","name":"VARCHAR"}]}') AS record
  FROM a
), known AS (SELECT DISTINCT to_json(movies)::VARCHAR AS record FROM movie_bronze),
held AS (
  SELECT r.file_path, count(known.record) AS in_bronze
  FROM r LEFT JOIN known ON to_json(r.record)::VARCHAR = known.record GROUP BY ALL
)
SELECT file_path, len(records)::BIGINT AS records, coalesce(in_bronze, 0) AS in_bronze,
       len(records)::BIGINT - coalesce(in_bronze, 0) AS missing
FROM a LEFT JOIN held USING (file_path)
