-- Each user's edits grouped into sessions split by more than 30 seconds of quiet.
WITH e AS (SELECT DISTINCT * FROM edit_archive),
g AS (SELECT user_name, "timestamp",
             CASE WHEN lag("timestamp") OVER (PARTITION BY user_name ORDER BY "timestamp") IS NULL
                    OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY user_name ORDER BY "timestamp")) > 30000000
                  THEN 1 ELSE 0 END AS starts FROM e),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_name, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS edits
FROM s GROUP BY user_name, session
