-- Edits and distinct editors per channel and 5-second window.
WITH e AS (SELECT DISTINCT * FROM edit_archive)
SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS window_start, channel, count(*) AS edits, count(DISTINCT user_name) AS editors
FROM e GROUP BY 1, 2
