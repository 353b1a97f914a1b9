SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT item) AS distinct_rows,
       CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key'
            WHEN count(DISTINCT item) = 1 THEN 'repeat'
            ELSE 'conflict' END AS problem
FROM lineitem item
GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL
