-- append sequence of every bronze contact row with no phone, no status or an unknown status
SELECT source_seq FROM contact_source
WHERE customer_id IS NOT NULL AND coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
  AND (phone IS NULL OR status IS NULL OR status NOT IN ('active', 'inactive', 'pending'))
