WITH paid AS (SELECT rental_id, count(*) AS listed, sum(amount) AS total FROM payments GROUP BY rental_id)
SELECT r.rental_id, m.member_id IS NOT NULL AS has_member, c.film_id IS NOT NULL AS has_copy, m.email, c.shelf, f.title,
       coalesce(p.listed, 0) AS payment_count, CAST(coalesce(p.total, 0) AS DECIMAL(20, 2)) AS paid_total
FROM rentals r
LEFT JOIN members m ON m.member_id = r.member_id
LEFT JOIN copies c ON c.film_id = r.film_id AND c.copy_no = r.copy_no
LEFT JOIN films f ON f.film_id = c.film_id
LEFT JOIN paid p ON p.rental_id = r.rental_id
