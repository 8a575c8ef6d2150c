-- Each line of the shop feed in its target's types, and whether any value is faulty.
SELECT
    *,
    shop_id IS NULL OR shop_name IS NULL OR shop_address IS NULL OR shop_city IS NULL
        OR shop_state IS NULL OR shop_country IS NULL OR shop_postcode IS NULL
        OR shop_phone IS NULL OR shop_email IS NULL AS faulty
FROM (
    SELECT
        line_id,
        batch_id,
        CASE WHEN length(rtrim(shop_id, ' ')) <= 20
             THEN left(shop_id, 20) END AS shop_id,
        shop_name,
        shop_address,
        shop_city,
        shop_state,
        shop_country,
        CASE WHEN length(rtrim(shop_postcode, ' ')) <= 15
             THEN left(shop_postcode, 15) END AS shop_postcode,
        CASE WHEN regexp_full_match(trim(shop_phone, ' '), '[+-]?\d+')
             THEN try_cast(trim(shop_phone) AS BIGINT) END AS shop_phone,
        CASE WHEN length(rtrim(shop_id || '@example.com')) <= 30
             THEN shop_id || '@example.com' END AS shop_email
    FROM shop_feed
)
