-- Per topic partition: rows, distinct offsets, gaps, repeated reads and late messages.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_messages),
s AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM m),
a AS (SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
             min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
             count(*) FILTER (WHERE "timestamp" < seen) AS late_messages FROM s GROUP BY 1, 2),
n AS (SELECT topic, "partition", count(*) AS rows FROM feed_messages GROUP BY 1, 2)
SELECT a.topic, a."partition", n.rows, a.messages, n.rows - a.messages AS repeated_rows, a.min_offset, a.max_offset,
       a.max_offset - a.min_offset + 1 - a.messages AS missing_offsets, a.min_timestamp, a.max_timestamp, a.late_messages
FROM a JOIN n USING (topic, "partition")
