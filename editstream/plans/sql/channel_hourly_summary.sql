-- Hourly rollup per channel.
WITH e AS (SELECT DISTINCT * FROM edit_archive)
SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour_start, channel,
       count(*) AS edits, count(DISTINCT user_name) AS editors,
       CAST(sum(CASE WHEN diff_bytes > 0 THEN diff_bytes ELSE 0 END) AS BIGINT) AS bytes_added,
       CAST(sum(CASE WHEN diff_bytes < 0 THEN -CAST(diff_bytes AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes_removed,
       count(*) FILTER (WHERE flags.is_bot_edit) AS bot_edits,
       count(*) FILTER (WHERE flags.is_new) AS new_pages,
       count(*) FILTER (WHERE flags.is_minor) AS minor_edits
FROM e GROUP BY 1, 2
