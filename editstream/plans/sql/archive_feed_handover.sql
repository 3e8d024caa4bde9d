-- Per topic partition, where the archive ends and the live feed begins.
WITH a AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM edit_archive),
f AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM feed_messages),
ae AS (SELECT "partition", max("offset") AS archive_last_offset, max("timestamp") AS archive_last_timestamp FROM a GROUP BY 1),
fs AS (SELECT "partition", min("offset") AS feed_first_offset, min("timestamp") AS feed_first_timestamp FROM f GROUP BY 1),
sh AS (SELECT "partition", count(*) AS shared_offsets FROM a WHERE ("partition", "offset") IN (SELECT ("partition", "offset") FROM f) GROUP BY 1)
SELECT coalesce(ae."partition", fs."partition") AS "partition", archive_last_offset, feed_first_offset,
       feed_first_offset - archive_last_offset - 1 AS unseen_offsets, coalesce(shared_offsets, 0) AS shared_offsets,
       archive_last_timestamp, feed_first_timestamp,
       CAST(floor((epoch_us(feed_first_timestamp) - epoch_us(archive_last_timestamp)) / 1000) AS BIGINT) AS handover_ms
FROM ae FULL JOIN fs ON ae."partition" = fs."partition"
LEFT JOIN sh ON sh."partition" = coalesce(ae."partition", fs."partition")
