-- The ten largest changes by absolute size per channel.
WITH e AS (SELECT DISTINCT * FROM edit_archive),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY abs(CAST(diff_bytes AS BIGINT)) DESC, "partition", "offset") AS INTEGER) AS rank FROM e)
SELECT channel, rank, "partition", "offset", user_name, title, diff_bytes FROM r WHERE rank <= 10
