SELECT member_id, full_name, email
FROM members
WHERE active AND member_id IN (
    SELECT r.member_id
    FROM rentals r
    WHERE r.fee > 5 AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.rental_id = r.rental_id)
)
