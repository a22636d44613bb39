-- sales totals per country over the silver rows
WITH bronze AS (
  SELECT * FROM sales_records WHERE customer_id IS NOT NULL AND country IS NOT NULL
), cand AS (
  SELECT customer_id, sales_amount, upper(trim(country, ' ')) AS country,
    upper(trim(country, ' ')) IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES') AS country_valid
  FROM bronze
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, extracted_at DESC, record_id DESC) = 1
)
SELECT country, CAST(count(customer_id) AS BIGINT) AS total_customers,
       CAST(sum(CAST(sales_amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_sales,
       CAST(sum(CAST(sales_amount AS DECIMAL(38, 2))) AS DOUBLE) / count(sales_amount) AS average_sales,
       min(sales_amount) AS minimum_sales, max(sales_amount) AS maximum_sales
FROM cand WHERE coalesce(country_valid, false)
GROUP BY country
