SELECT rental_id, member_id, due_on, fee
FROM rentals
WHERE rental_status = 'overdue'
ORDER BY due_on NULLS LAST, rental_id
LIMIT 100
