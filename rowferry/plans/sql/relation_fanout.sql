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
), fanouts AS (
    SELECT p.fk_name, count(c.parent_key) AS fanout
    FROM parents p LEFT JOIN children c ON p.fk_name = c.fk_name AND p.parent_key = c.parent_key
    GROUP BY p.fk_name, p.parent_key
)
SELECT fk_name, count(fanout) AS parent_rows, count(*) FILTER (fanout = 0) AS childless_parents,
       sum(fanout) / count(fanout) AS mean_children,
       list(fanout ORDER BY fanout)[(count(fanout) + 1) // 2] AS median_children,
       list(fanout ORDER BY fanout)[(99 * count(fanout) + 99) // 100] AS p99_children,
       max(fanout) AS max_children
FROM (SELECT DISTINCT fk_name FROM catalog_relations) LEFT JOIN fanouts USING (fk_name)
GROUP BY fk_name
