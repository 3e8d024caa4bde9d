-- The raw topic with repeated reads removed.
SELECT DISTINCT * FROM feed_messages
