SELECT *
FROM (SELECT *, 'source' AS taken_from FROM members UNION ALL SELECT *, 'mirror' FROM mirror_members)
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_update DESC NULLS LAST, taken_from DESC) = 1
