WITH sides AS (
    SELECT 'source' AS side, * FROM members UNION ALL SELECT 'mirror', * FROM mirror_members
), cells AS (
    SELECT side, member_id, cell.*
    FROM sides, LATERAL (VALUES
        ('member_id', CAST(member_id AS VARCHAR)),
        ('store_id', CAST(store_id AS VARCHAR)),
        ('referred_by', CAST(referred_by AS VARCHAR)),
        ('full_name', CAST(full_name AS VARCHAR)),
        ('email', CAST(email AS VARCHAR)),
        ('tier', CAST(tier AS VARCHAR)),
        ('points', CAST(points AS VARCHAR)),
        ('active', CAST(active AS VARCHAR)),
        ('joined_on', CAST(joined_on AS VARCHAR)),
        ('remarks', CAST(remarks AS VARCHAR)),
        ('last_update', strftime(last_update, '%Y-%m-%dT%H:%M:%S.%f'))
    ) AS cell(column_name, text)
)
SELECT member_id, column_name,
       CASE WHEN count(*) = 2 THEN 'changed' ELSE 'only_' || min(side) END AS difference,
       min(text) FILTER (side = 'source') AS source_value,
       min(text) FILTER (side = 'mirror') AS mirror_value
FROM cells
GROUP BY member_id, column_name
HAVING source_value IS DISTINCT FROM mirror_value AND (count(*) = 2 OR column_name = 'member_id')
