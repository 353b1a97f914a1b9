SELECT * FROM rentals WHERE returned_at < rented_at
