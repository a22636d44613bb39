SELECT
  country,
  total_customers,
  total_sales,
  average_sales,
  minimum_sales,
  maximum_sales
FROM gold_country_sales
