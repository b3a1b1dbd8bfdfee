-- Every distinct feed row once.
SELECT DISTINCT * FROM feed_bars
