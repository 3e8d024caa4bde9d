-- The three most active users of each 5-second window.
WITH e AS (SELECT DISTINCT * FROM edit_archive),
w AS (SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS window_start, user_name, count(*) AS edits FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY edits DESC, user_name) AS INTEGER) AS rank FROM w)
SELECT window_start, rank, user_name, edits FROM r WHERE rank <= 3
