WITH singles AS (
    SELECT basket, code AS codes, code FROM basket_items
),
pairs AS (
    SELECT basket, codes || '|' || next.code AS codes, next.code
    FROM singles AS so_far JOIN basket_items AS next USING (basket)
    WHERE so_far.code < next.code
    QUALIFY count(*) OVER (PARTITION BY so_far.codes, next.code) >= 5
),
triples AS (
    SELECT basket, codes || '|' || next.code AS codes, next.code
    FROM pairs AS so_far JOIN basket_items AS next USING (basket)
    WHERE so_far.code < next.code
    QUALIFY count(*) OVER (PARTITION BY so_far.codes, next.code) >= 5
),
quadruples AS (
    SELECT basket, codes || '|' || next.code AS codes, next.code
    FROM triples AS so_far JOIN basket_items AS next USING (basket)
    WHERE so_far.code < next.code
    QUALIFY count(*) OVER (PARTITION BY so_far.codes, next.code) >= 5
)
SELECT codes AS product_codes, set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM basket_items) AS support
FROM (SELECT codes, 3 AS set_size FROM triples UNION ALL SELECT codes, 4 FROM quadruples)
GROUP BY codes, set_size
HAVING count(*) * 1000000 >= (SELECT max(basket) FROM basket_items)
