SELECT rental_id, member_id, returned_at, fee
FROM rentals
WHERE copy_no = 1 AND rental_status = 'returned' AND (fee > 3 OR returned_at IS NULL)
