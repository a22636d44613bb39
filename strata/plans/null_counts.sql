-- NULLs per column of the sales table
UNPIVOT (
  SELECT
    CAST(count_if(record_id IS NULL) AS BIGINT) AS record_id,
    CAST(count_if(customer_id IS NULL) AS BIGINT) AS customer_id,
    CAST(count_if(customer_name IS NULL) AS BIGINT) AS customer_name,
    CAST(count_if(email IS NULL) AS BIGINT) AS email,
    CAST(count_if(country IS NULL) AS BIGINT) AS country,
    CAST(count_if(city IS NULL) AS BIGINT) AS city,
    CAST(count_if(address IS NULL) AS BIGINT) AS address,
    CAST(count_if(sales_amount IS NULL) AS BIGINT) AS sales_amount,
    CAST(count_if(quantity IS NULL) AS BIGINT) AS quantity,
    CAST(count_if(updated_at IS NULL) AS BIGINT) AS updated_at,
    CAST(count_if(extracted_at IS NULL) AS BIGINT) AS extracted_at
  FROM sales_records
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
