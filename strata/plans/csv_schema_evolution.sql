-- columns of the evolving table in order of first appearance across landed files
WITH h AS (
  SELECT file_path, landed_at, string_split(regexp_extract(content, '^([^\r\n]*)', 1), ',') AS cols
  FROM landing_files
), c AS (
  SELECT file_path, landed_at, unnest(cols) AS column_name, generate_subscripts(cols, 1) AS pos FROM h
), firsts AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY landed_at, file_path, pos) = 1
)
SELECT column_name,
       CASE column_name WHEN 'sales_amount' THEN 'DOUBLE' WHEN 'quantity' THEN 'INT' ELSE 'STRING' END AS data_type,
       CAST(row_number() OVER (ORDER BY landed_at, file_path, pos) AS INTEGER) AS position,
       file_path AS first_file
FROM firsts
