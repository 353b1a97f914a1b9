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
)
SELECT fk_name, parent_key, count(*) AS child_rows
FROM children ANTI JOIN parents USING (fk_name, parent_key)
WHERE parent_key IS NOT NULL
GROUP BY ALL
