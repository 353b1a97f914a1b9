WITH children(fk_name, parent_key) AS (
    SELECT 'copies_film_fk', CAST(film_id AS VARCHAR) FROM copies
    UNION ALL SELECT 'copies_store_fk', CAST(store_id AS VARCHAR) FROM copies
    UNION ALL SELECT 'members_referrer_fk', CAST(referred_by AS VARCHAR) FROM members
    UNION ALL SELECT 'members_store_fk', CAST(store_id AS VARCHAR) FROM members
    UNION ALL SELECT 'payments_member_fk', CAST(member_id AS VARCHAR) FROM payments
    UNION ALL SELECT 'payments_rental_fk', CAST(rental_id AS VARCHAR) FROM payments
    UNION ALL SELECT 'rentals_copy_fk', film_id || ',' || copy_no FROM rentals
    UNION ALL SELECT 'rentals_member_fk', CAST(member_id AS VARCHAR) FROM rentals
), parents(fk_name, parent_key) AS (
    SELECT 'copies_film_fk', CAST(film_id AS VARCHAR) FROM films
    UNION ALL SELECT 'copies_store_fk', CAST(store_id AS VARCHAR) FROM stores
    UNION ALL SELECT 'members_referrer_fk', CAST(member_id AS VARCHAR) FROM members
    UNION ALL SELECT 'members_store_fk', CAST(store_id AS VARCHAR) FROM stores
    UNION ALL SELECT 'payments_member_fk', CAST(member_id AS VARCHAR) FROM members
    UNION ALL SELECT 'payments_rental_fk', CAST(rental_id AS VARCHAR) FROM rentals
    UNION ALL SELECT 'rentals_copy_fk', film_id || ',' || copy_no FROM copies
    UNION ALL SELECT 'rentals_member_fk', CAST(member_id AS VARCHAR) FROM members
), counts AS (
    SELECT c.fk_name, count(*) AS total, count(*) - count(c.parent_key) AS blank,
           count(c.parent_key) - count(p.parent_key) AS orphaned
    FROM children c LEFT JOIN parents p ON p.fk_name = c.fk_name AND p.parent_key = c.parent_key
    GROUP BY c.fk_name
)
SELECT fk_name, parent_table, string_agg(parent_column, ',' ORDER BY key_seq) AS parent_keys,
       child_table, string_agg(child_column, ',' ORDER BY key_seq) AS child_keys,
       coalesce(total, 0) AS child_rows, coalesce(blank, 0) AS null_rows, coalesce(orphaned, 0) AS orphan_rows
FROM catalog_relations LEFT JOIN counts USING (fk_name)
GROUP BY ALL
