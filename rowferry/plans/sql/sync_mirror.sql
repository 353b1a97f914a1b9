SELECT coalesce(s.member_id, m.member_id) AS member_id,
       nullif(s.store_id, m.store_id) AS store_id,
       nullif(s.referred_by, m.referred_by) AS referred_by,
       nullif(s.full_name, m.full_name) AS full_name,
       nullif(s.email, m.email) AS email,
       nullif(s.tier, m.tier) AS tier,
       nullif(s.points, m.points) AS points,
       nullif(s.active, m.active) AS active,
       nullif(s.joined_on, m.joined_on) AS joined_on,
       nullif(s.remarks, m.remarks) AS remarks,
       nullif(s.last_update, m.last_update) AS last_update,
       CASE WHEN m.member_id IS NULL THEN 'insert' WHEN s.member_id IS NULL THEN 'delete' ELSE 'update' END AS push_mode,
       CASE WHEN s.member_id IS NULL THEN 'member_id' ELSE concat_ws(
           ',',
           'member_id',
           CASE WHEN m.member_id IS NULL OR s.store_id IS DISTINCT FROM m.store_id THEN 'store_id' END,
           CASE WHEN m.member_id IS NULL OR s.referred_by IS DISTINCT FROM m.referred_by THEN 'referred_by' END,
           CASE WHEN m.member_id IS NULL OR s.full_name IS DISTINCT FROM m.full_name THEN 'full_name' END,
           CASE WHEN m.member_id IS NULL OR s.email IS DISTINCT FROM m.email THEN 'email' END,
           CASE WHEN m.member_id IS NULL OR s.tier IS DISTINCT FROM m.tier THEN 'tier' END,
           CASE WHEN m.member_id IS NULL OR s.points IS DISTINCT FROM m.points THEN 'points' END,
           CASE WHEN m.member_id IS NULL OR s.active IS DISTINCT FROM m.active THEN 'active' END,
           CASE WHEN m.member_id IS NULL OR s.joined_on IS DISTINCT FROM m.joined_on THEN 'joined_on' END,
           CASE WHEN m.member_id IS NULL OR s.remarks IS DISTINCT FROM m.remarks THEN 'remarks' END,
           CASE WHEN m.member_id IS NULL OR s.last_update IS DISTINCT FROM m.last_update THEN 'last_update' END
       ) END AS supplied
FROM members s FULL JOIN mirror_members m ON s.member_id = m.member_id
WHERE s IS DISTINCT FROM m
