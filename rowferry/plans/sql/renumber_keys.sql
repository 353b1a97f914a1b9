WITH id_map AS (
    SELECT member_id,
           (SELECT coalesce(max(member_id), 0) FROM mirror_members) + row_number() OVER (ORDER BY member_id) AS new_id
    FROM members
)
SELECT rental_id, member_id AS old_member_id, new_id AS new_member_id
FROM rentals LEFT JOIN id_map USING (member_id)
