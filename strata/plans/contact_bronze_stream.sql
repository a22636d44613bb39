-- append sequence of every contact row that reaches bronze
SELECT source_seq FROM contact_source
WHERE customer_id IS NOT NULL AND coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
