SELECT shop_id, shop_name, shop_phone, shop_email, shop_id || '@example.com' AS derived_email,
       shop_email = derived_email AS email_matches
FROM shops
