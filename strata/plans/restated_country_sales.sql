-- cumulative clients and sales per quarter end and country, by delivery time and by change time
WITH ends AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2026-01-01', INTERVAL 3 MONTH)) AS quarter_end
), seen AS (
  SELECT quarter_end, 'reported' AS view, s.* FROM ends JOIN sales_records s ON s.extracted_at AT TIME ZONE 'UTC' < quarter_end
  UNION ALL
  SELECT quarter_end, 'restated' AS view, s.* FROM ends JOIN sales_records s ON s.updated_at AT TIME ZONE 'UTC' < quarter_end
), latest AS (
  SELECT * REPLACE (upper(trim(country, ' ')) AS country) FROM seen
  WHERE customer_id IS NOT NULL AND country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY view, quarter_end, customer_id ORDER BY updated_at DESC, extracted_at DESC, record_id DESC) = 1
)
SELECT quarter_end, country,
       CAST(count(*) FILTER (view = 'reported') AS BIGINT) AS reported_clients,
       CAST(count(*) FILTER (view = 'restated') AS BIGINT) AS restated_clients,
       sum(sales_amount) FILTER (view = 'reported') AS reported_sales,
       sum(sales_amount) FILTER (view = 'restated') AS restated_sales
FROM latest WHERE country IN ('US', 'GB', 'CA', 'AU', 'DE', 'FR', 'IT', 'ES')
GROUP BY 1, 2
