-- positive_sales counted on every sales row
SELECT 'positive_sales' AS rule, 'warn' AS action,
       CAST(count_if(coalesce(sales_amount >= 0, false)) AS BIGINT) AS passed,
       CAST(count_if(NOT coalesce(sales_amount >= 0, false)) AS BIGINT) AS failed
FROM sales_records
