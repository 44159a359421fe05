SELECT DISTINCT
    change_id, CAST(length(notes) AS INTEGER) AS note_length, note_length - 1000 AS excess
FROM login_feed
WHERE length(notes) > 1000
