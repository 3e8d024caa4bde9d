-- The twenty most edited pages with their distinct editors.
WITH e AS (SELECT DISTINCT * FROM edit_archive WHERE title IS NOT NULL),
p AS (SELECT title, count(*) AS edits, count(DISTINCT user_name) AS editors FROM e GROUP BY title),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY edits DESC, title) AS INTEGER) AS rank FROM p)
SELECT rank, title, edits, editors FROM r WHERE rank <= 20
