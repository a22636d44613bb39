-- landed files repeating the content of an earlier file, with the original's path
WITH f AS (
  SELECT file_path, landed_at, sha256(content) AS content_sha256 FROM landing_files
), o AS (
  SELECT content_sha256, arg_min(file_path, (landed_at, file_path)) AS original_path, count(*) AS copies
  FROM f GROUP BY content_sha256
)
SELECT f.file_path, f.landed_at AT TIME ZONE 'UTC' AS landed_at, o.original_path, f.content_sha256
FROM f JOIN o USING (content_sha256)
WHERE o.copies > 1 AND f.file_path <> o.original_path
