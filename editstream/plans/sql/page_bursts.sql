-- Pages edited more than twice within one 5-second window.
WITH e AS (SELECT DISTINCT * FROM edit_archive WHERE title IS NOT NULL)
SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS window_start, title, count(*) AS edits, count(DISTINCT user_name) AS editors
FROM e GROUP BY 1, 2 HAVING count(*) > 2
