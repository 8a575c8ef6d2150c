SELECT coalesce(strftime(sales_date, '%Y-%m'), 'undated') AS sale_month,
       count(*) AS row_count,
       count(DISTINCT sales_id) AS sale_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0)::DOUBLE AS total_amount
FROM sales_view
GROUP BY ALL
