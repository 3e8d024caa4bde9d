-- Per-user window counts with a running total per user.
WITH e AS (SELECT DISTINCT * FROM edit_archive),
w AS (SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS window_start, user_name, count(*) AS edits FROM e GROUP BY 1, 2)
SELECT window_start, user_name, edits,
       CAST(sum(edits) OVER (PARTITION BY user_name ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS user_total
FROM w
