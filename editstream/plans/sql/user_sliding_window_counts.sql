-- Each user's edits in 1-minute windows that slide every 5 seconds.
WITH e AS (SELECT DISTINCT * FROM edit_archive),
s AS (SELECT epoch_us("timestamp") - epoch_us("timestamp") % 5000000 AS step_us, user_name FROM e),
x AS (SELECT step_us - i * 5000000 AS start_us, user_name FROM s, range(12) AS t(i))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end, user_name, count(*) AS edits
FROM x GROUP BY start_us, user_name
