-- Every distinct message numbered in (partition, offset) order.
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM feed_messages),
r AS (SELECT "partition", "offset", row_number() OVER (ORDER BY "partition", "offset") AS count_n FROM m)
SELECT "partition", "offset", count_n, 'Count: ' || CAST(count_n AS VARCHAR) AS line FROM r
