-- latest cleansed state of every customer over all of its bronze sales rows
SELECT customer_id, trim(customer_name, ' ') AS customer_name, trim(email, ' ') AS email,
       upper(trim(country, ' ')) AS country, city, record_id
FROM sales_records
WHERE customer_id IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC, record_id DESC) = 1
