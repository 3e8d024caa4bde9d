-- Per-channel window counts with a running total per channel.
WITH e AS (SELECT DISTINCT * FROM edit_archive),
w AS (SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS window_start, channel, count(*) AS edits FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(edits) OVER (PARTITION BY channel ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS channel_total FROM w)
SELECT window_start, channel, edits, channel_total, 'Count: ' || CAST(channel_total AS VARCHAR) AS line FROM r
