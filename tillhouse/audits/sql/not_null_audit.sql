WITH counted AS (
    SELECT 'product_feed' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), sum(COLUMNS(* EXCLUDE (batch_id))),
                count(DISTINCT CASE WHEN COLUMNS(* EXCLUDE (batch_id)) = 1 THEN batch_id END)]
        FROM (
            SELECT batch_id, (COLUMNS(* EXCLUDE (line_id, batch_id)) IS NULL)::INTEGER
            FROM product_feed
        )
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'customer_feed' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), sum(COLUMNS(* EXCLUDE (batch_id))),
                count(DISTINCT CASE WHEN COLUMNS(* EXCLUDE (batch_id)) = 1 THEN batch_id END)]
        FROM (
            SELECT batch_id, (COLUMNS(* EXCLUDE (line_id, batch_id)) IS NULL)::INTEGER
            FROM customer_feed
        )
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'shop_feed' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), sum(COLUMNS(* EXCLUDE (batch_id))),
                count(DISTINCT CASE WHEN COLUMNS(* EXCLUDE (batch_id)) = 1 THEN batch_id END)]
        FROM (
            SELECT batch_id, (COLUMNS(* EXCLUDE (line_id, batch_id)) IS NULL)::INTEGER
            FROM shop_feed
        )
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'staff_feed' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), sum(COLUMNS(* EXCLUDE (batch_id))),
                count(DISTINCT CASE WHEN COLUMNS(* EXCLUDE (batch_id)) = 1 THEN batch_id END)]
        FROM (
            SELECT batch_id, (COLUMNS(* EXCLUDE (line_id, batch_id)) IS NULL)::INTEGER
            FROM staff_feed
        )
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
)
SELECT table_name, column_name, counts[1]::BIGINT AS row_count,
       coalesce(counts[2], 0)::BIGINT AS null_count, counts[3]::BIGINT AS batch_count
FROM counted
