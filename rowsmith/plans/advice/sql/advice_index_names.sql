WITH keyed AS (
    SELECT *, [
        entry.column_name FOR entry IN advised_columns
        IF entry.column_name IS NOT NULL AND entry.column_usage IN ('EQUALITY', 'INEQUALITY')
    ] AS key_names
    FROM index_advice
)
SELECT
    index_handle,
    '[' || replace(table_name, ']', ']]') || ']' AS quoted_table,
    '[' || replace(
        replace('IX_' || table_name || '_' || array_to_string(key_names, '_'), '-', '_'), ']', ']]'
    ) || ']' AS quoted_index,
    array_to_string(['[' || replace(k, ']', ']]') || ']' FOR k IN key_names], ',') AS quoted_keys
FROM keyed
WHERE table_name IS NOT NULL AND len(key_names) > 0
