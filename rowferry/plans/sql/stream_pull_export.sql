SELECT rental_id, member_id, rented_at, fee, coalesce(strftime(rented_at, '%Y-%m'), 'unknown') AS folder
FROM rentals
WHERE fee > 0
