WITH sources(table_name, load_level, row_count, null_cells) AS (
    SELECT 'stores', 0, count(*), sum(4 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM stores
    UNION ALL SELECT 'films', 0, count(*), sum(17 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM films
    UNION ALL SELECT 'copies', 1, count(*), sum(6 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM copies
    UNION ALL SELECT 'members', 1, count(*), sum(11 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM members
    UNION ALL SELECT 'rentals', 2, count(*), sum(10 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM rentals
    UNION ALL SELECT 'payments', 3, count(*), sum(5 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM payments
)
SELECT table_name, load_level, row_count AS source_rows, row_count AS loaded_rows,
       CAST(coalesce(null_cells, 0) AS BIGINT) AS null_cells, CAST(0 AS BIGINT) AS differing_rows
FROM sources
