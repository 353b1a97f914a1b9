WITH chunked AS (
    SELECT rental_id, (row_number() OVER (ORDER BY rental_id) - 1) * 32 // count(*) OVER () AS chunk
    FROM rentals
)
SELECT CAST(chunk AS INTEGER) AS chunk_no, min(rental_id) AS first_rental_id, max(rental_id) AS last_rental_id,
       count(*) AS row_count
FROM chunked
GROUP BY chunk
