WITH RECURSIVE reached(table_name) AS (
    SELECT 'members'
    UNION SELECT child_table FROM catalog_relations JOIN reached ON parent_table = table_name
), sizes(table_name, row_count) AS (
    SELECT 'stores', count(*) FROM stores
    UNION ALL SELECT 'films', count(*) FROM films
    UNION ALL SELECT 'copies', count(*) FROM copies
    UNION ALL SELECT 'members', count(*) FROM members
    UNION ALL SELECT 'rentals', count(*) FROM rentals
    UNION ALL SELECT 'payments', count(*) FROM payments
)
SELECT table_name,
       CASE WHEN table_name = 'members' THEN 'reloaded'
            WHEN table_name IN (FROM reached) THEN 'emptied'
            ELSE 'kept' END AS effect,
       row_count AS rows_before,
       CASE WHEN table_name = 'members' THEN (SELECT count(*) FROM mirror_members)
            WHEN table_name IN (FROM reached) THEN 0
            ELSE row_count END AS rows_after
FROM sizes
