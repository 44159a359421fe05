WITH entries AS (
    SELECT index_handle, database_id, table_name, unnest(advised_columns, recursive := true)
    FROM index_advice
), shapes AS (
    SELECT
        index_handle, database_id, table_name,
        list_sort(
            list(DISTINCT column_id || column_usage)
                FILTER (column_usage IN ('EQUALITY', 'INEQUALITY'))
        ) AS key_set,
        coalesce(list(DISTINCT column_id) FILTER (column_usage = 'INCLUDE'), []) AS extras
    FROM entries WHERE column_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    a.index_handle,
    first(b.index_handle ORDER BY len(b.extras) DESC, b.index_handle) AS keep_handle,
    keep_handle <> a.index_handle AS is_redundant
FROM shapes a JOIN shapes b USING (database_id, table_name, key_set)
WHERE list_has_all(b.extras, a.extras)
GROUP BY a.index_handle
