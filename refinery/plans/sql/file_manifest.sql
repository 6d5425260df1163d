-- Landing files whose whole path contains 'movie_', with byte length and time.
SELECT file_path, octet_length(encode(body))::BIGINT AS length, modified_at
FROM movie_files WHERE contains(file_path, 'movie_')
