WITH keys(table_name, holders, has_null) AS (
    SELECT 'stores', count(*), store_id IS NULL FROM stores GROUP BY store_id
    UNION ALL
    SELECT 'films', count(*), film_id IS NULL FROM films GROUP BY film_id
    UNION ALL
    SELECT 'copies', count(*), film_id IS NULL OR copy_no IS NULL FROM copies GROUP BY film_id, copy_no
    UNION ALL
    SELECT 'members', count(*), member_id IS NULL FROM members GROUP BY member_id
    UNION ALL
    SELECT 'rentals', count(*), rental_id IS NULL FROM rentals GROUP BY rental_id
    UNION ALL
    SELECT 'payments', count(*), false FROM payments GROUP BY rental_id, member_id, amount, tender, paid_at
), described AS (
    SELECT table_name,
           coalesce(string_agg(column_name, ',' ORDER BY key_seq) FILTER (key_seq IS NOT NULL), '') AS key_columns,
           string_agg(column_name || ':' || type_name, ';' ORDER BY column_pos) AS column_types
    FROM catalog_columns
    GROUP BY table_name
)
SELECT table_name, key_columns, column_types,
       CAST(coalesce(sum(holders), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(holders - 1), 0) AS BIGINT) AS surplus_rows,
       CAST(coalesce(sum(holders) FILTER (has_null), 0) AS BIGINT) AS null_keys
FROM described LEFT JOIN keys USING (table_name)
GROUP BY ALL
