-- per delivery month: rows, rows delivered more than 30 days after their change, longest delay in days
SELECT CAST(date_trunc('month', extracted_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month,
       CAST(count(*) AS BIGINT) AS rows_delivered,
       CAST(count_if((epoch_us(extracted_at) - epoch_us(updated_at)) / 86400000000.0 > 30) AS BIGINT) AS rows_late,
       CAST(max(floor((epoch_us(extracted_at) - epoch_us(updated_at)) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM sales_records
GROUP BY 1
