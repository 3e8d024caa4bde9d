-- Each page's earliest edit and its number of edits.
WITH e AS (SELECT DISTINCT * FROM edit_archive WHERE title IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY "timestamp", "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY title) AS edits FROM e)
SELECT title, user_name, "timestamp", "partition", "offset", coalesce(flags.is_new, false) AS is_new, edits
FROM r WHERE rn = 1
