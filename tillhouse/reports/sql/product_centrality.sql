WITH RECURSIVE links AS (
    SELECT a.code AS sender, b.code AS receiver,
           count(*) / sum(count(*)) OVER (PARTITION BY a.code) AS part
    FROM basket_items AS a JOIN basket_items AS b ON a.basket = b.basket AND a.code != b.code
    GROUP BY a.code, b.code
),
nodes AS (
    SELECT sender AS code, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY sender
),
scores AS (
    SELECT 0 AS iteration, code, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, receiver, n, 0.15 / n + 0.85 * sum(score * part)
    FROM scores JOIN links ON sender = code
    WHERE iteration < 10
    GROUP BY iteration, receiver, n
)
SELECT code AS product_code, neighbours, score
FROM scores JOIN nodes USING (code)
WHERE iteration = 10
