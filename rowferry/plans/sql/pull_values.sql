SELECT * FROM rentals WHERE rental_status = 'open' AND copy_no = 1
