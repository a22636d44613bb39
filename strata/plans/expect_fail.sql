-- email rule with the fail action on every sales row
WITH f AS (
  SELECT coalesce(regexp_full_match(trim(email, ' '), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false) AS ok
  FROM sales_records
)
SELECT 'valid_email_format' AS rule, CAST(count(*) AS BIGINT) AS checked,
       CAST(count_if(NOT ok) AS BIGINT) AS failed, count_if(NOT ok) = 0 AS published
FROM f
