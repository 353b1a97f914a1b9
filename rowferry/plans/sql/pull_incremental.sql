WITH mark AS (
    SELECT max(last_update) AS newest FROM mirror_members
), pulled AS (
    SELECT members.* FROM members, mark WHERE newest IS NULL OR last_update >= newest
)
SELECT *, true AS refreshed FROM pulled
UNION ALL
SELECT *, false FROM mirror_members ANTI JOIN pulled USING (member_id)
