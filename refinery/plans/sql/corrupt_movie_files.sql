-- Feed files that give no movie record, with the reason.
WITH f AS (
  SELECT file_path, body,
         coalesce(json_valid(body), false)
           AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS readable
  FROM movie_files WHERE contains(regexp_extract(file_path, '[^/]*$'), 'movie_')
), r AS (
  SELECT file_path,
         CASE WHEN regexp_replace(body, '\s', '', 'g') = '' THEN 'empty'
              WHEN NOT readable THEN 'malformed'
              WHEN coalesce(json_type(body, '$.movie') <> 'ARRAY'
                            OR json_array_length(body, '$.movie') = 0, true) THEN 'no_records'
         END AS reason
  FROM f
)
SELECT file_path, reason FROM r WHERE reason IS NOT NULL
