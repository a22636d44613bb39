-- customers with bronze sales rows who never appear in any master export
WITH per_customer AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS sales_rows,
         min(updated_at) AT TIME ZONE 'UTC' AS first_change, max(updated_at) AT TIME ZONE 'UTC' AS last_change
  FROM sales_records
  WHERE customer_id IS NOT NULL AND country IS NOT NULL
  GROUP BY customer_id
)
SELECT * FROM per_customer
WHERE customer_id NOT IN (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL)
