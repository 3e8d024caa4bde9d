-- Per-user activity over the whole archive.
WITH e AS (SELECT DISTINCT * FROM edit_archive)
SELECT user_name, count(*) AS edits, min("timestamp") AS first_edit, max("timestamp") AS last_edit,
       count(DISTINCT channel) AS channels,
       CAST(sum(CASE WHEN diff_bytes > 0 THEN diff_bytes ELSE 0 END) AS BIGINT) AS bytes_added,
       CAST(sum(CASE WHEN diff_bytes < 0 THEN -CAST(diff_bytes AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes_removed,
       count(*) FILTER (WHERE flags.is_bot_edit) AS bot_edits
FROM e GROUP BY user_name
