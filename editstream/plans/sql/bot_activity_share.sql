-- Share of bot-flagged edits per minute.
WITH e AS (SELECT DISTINCT * FROM edit_archive)
SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 60000000) AS minute_start,
       count(*) AS edits, count(*) FILTER (WHERE flags.is_bot_edit) AS bot_edits,
       (count(*) FILTER (WHERE flags.is_bot_edit))::DOUBLE / count(*) AS bot_share
FROM e GROUP BY 1
