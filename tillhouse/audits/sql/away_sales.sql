SELECT staff_id, staff.shop_id AS home_shop_id, count(*) AS sale_count,
       count(*) FILTER (sale.shop_id != staff.shop_id) AS away_count,
       count(DISTINCT sale.shop_id) FILTER (sale.shop_id != staff.shop_id) AS away_shops,
       count(*) FILTER (sales_date::DATE < date_of_joining) AS early_count
FROM shop_sales AS sale JOIN staff USING (staff_id)
GROUP BY ALL
HAVING away_count + early_count > 0
