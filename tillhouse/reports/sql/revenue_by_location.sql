SELECT CASE grouping(shop_country, shop_state, shop_city, shop_id)
           WHEN 0 THEN 'shop' WHEN 1 THEN 'city' WHEN 3 THEN 'state' WHEN 7 THEN 'country'
           ELSE 'total' END AS level,
       shop_country, shop_state, shop_city, shop_id,
       sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT customer_id) AS customer_count
FROM sale_lines JOIN shops USING (shop_id)
GROUP BY ROLLUP (shop_country, shop_state, shop_city, shop_id)
HAVING count(*) > 0
