SELECT rental_id, member_id, fee
FROM rentals
WHERE rental_status = 'returned' AND CAST(returned_at AS DATE) > due_on
