WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS baskets FROM basket_items
)
SELECT a.code AS product_a, b.code AS product_b, count(*) AS baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT max(basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.code < b.code
GROUP BY a.code, b.code, a.baskets, b.baskets
HAVING count(*) >= 5
