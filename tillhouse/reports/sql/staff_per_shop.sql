SELECT shop_name, count(*) AS staff_number
FROM shops JOIN staff USING (shop_id)
GROUP BY ALL
