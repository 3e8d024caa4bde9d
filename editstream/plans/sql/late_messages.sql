-- Messages more than five seconds behind a timestamp seen earlier in their partition.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_messages),
s AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM m),
l AS (SELECT *, CASE WHEN seen > "timestamp" THEN CAST(floor((epoch_us(seen) - epoch_us("timestamp")) / 1000) AS BIGINT) ELSE 0 END AS lateness_ms FROM s)
SELECT "partition", "offset", "timestamp",
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS window_start, lateness_ms
FROM l WHERE lateness_ms > 5000
