WITH people AS (
    SELECT member_id, full_name,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM members
), grouped AS (
    SELECT member_id, min(member_id) OVER (PARTITION BY full_name, address) AS survivor_id
    FROM people
    WHERE full_name <> '' AND address <> ''
)
SELECT member_id, survivor_id,
       (SELECT count(*) FROM rentals r WHERE r.member_id = g.member_id) AS rentals_moved,
       (SELECT count(*) FROM payments p WHERE p.member_id = g.member_id) AS payments_moved,
       (SELECT count(*) FROM members m WHERE m.referred_by = g.member_id) AS referrals_moved
FROM grouped g
WHERE member_id <> survivor_id
