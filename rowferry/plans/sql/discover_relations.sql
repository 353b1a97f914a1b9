WITH ids(table_name, column_name, id) AS (
    SELECT 'stores', 'store_id', store_id FROM stores
    UNION SELECT 'films', 'film_id', film_id FROM films
    UNION SELECT 'films', 'master_crc', master_crc FROM films
    UNION SELECT 'copies', 'film_id', film_id FROM copies
    UNION SELECT 'copies', 'store_id', store_id FROM copies
    UNION SELECT 'members', 'member_id', member_id FROM members
    UNION SELECT 'members', 'store_id', store_id FROM members
    UNION SELECT 'members', 'referred_by', referred_by FROM members
    UNION SELECT 'rentals', 'rental_id', rental_id FROM rentals
    UNION SELECT 'rentals', 'member_id', member_id FROM rentals
    UNION SELECT 'rentals', 'film_id', film_id FROM rentals
    UNION SELECT 'rentals', 'store_id', store_id FROM rentals
    UNION SELECT 'payments', 'rental_id', rental_id FROM payments
    UNION SELECT 'payments', 'member_id', member_id FROM payments
), single_keys AS (
    SELECT table_name, min(column_name) AS column_name
    FROM catalog_columns WHERE key_seq IS NOT NULL GROUP BY table_name HAVING count(*) = 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS id_count FROM ids WHERE id IS NOT NULL
), declared AS (
    SELECT min([child_table, child_column, parent_table]) FROM catalog_relations GROUP BY fk_name HAVING count(*) = 1
)
SELECT *, [child_table, child_column, parent_table] IN (FROM declared) AS is_declared
FROM (
    SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
           c.id_count AS child_values, count(*) AS found_values, p.id_count AS parent_rows
    FROM (FROM counted ANTI JOIN single_keys USING (table_name, column_name)) c
    JOIN (FROM counted SEMI JOIN single_keys USING (table_name, column_name)) p USING (id)
    GROUP BY ALL
)
WHERE 5 * found_values >= 4 * child_values
