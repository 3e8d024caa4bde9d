-- Flagship window counts and global running total over the distinct archive edits.
WITH e AS (SELECT DISTINCT * FROM edit_archive),
w AS (
  SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS window_start, user_name,
         arg_min_null(channel, (epoch_us("timestamp"), "partition", "offset")) AS channel,
         count(*) AS edits
  FROM e GROUP BY 1, 2),
r AS (
  SELECT *, CAST(sum(edits) OVER (ORDER BY window_start, user_name ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
  FROM w)
SELECT window_start, user_name, channel, edits, running_total, 'Count: ' || CAST(running_total AS VARCHAR) AS line FROM r
