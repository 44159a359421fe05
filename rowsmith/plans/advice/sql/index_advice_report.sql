WITH entries AS (
    SELECT index_handle, table_name, unnest(advised_columns) AS entry
    FROM index_advice WHERE database_id = 1
)
SELECT table_name, entry.column_name, entry.column_usage
FROM entries JOIN index_groups USING (index_handle)
ORDER BY index_group_handle, index_handle, entry.column_id NULLS FIRST
