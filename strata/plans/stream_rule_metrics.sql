-- bronze rule totals over the whole contact stream
SELECT 'valid_customer_id' AS rule,
       CAST(count_if(customer_id IS NOT NULL) AS BIGINT) AS passed,
       CAST(count_if(customer_id IS NULL) AS BIGINT) AS failed
FROM contact_source
UNION ALL
SELECT 'valid_email_format',
       CAST(count_if(coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)) AS BIGINT),
       CAST(count_if(NOT coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)) AS BIGINT)
FROM contact_source
