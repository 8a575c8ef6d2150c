SELECT year, month_of_sale, month, total::DOUBLE AS total_sales
FROM month_totals
