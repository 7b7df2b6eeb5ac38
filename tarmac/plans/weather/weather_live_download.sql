-- A download from the recorded answers leaves the same cache as resuming from them does.
-- Uses: weather_cache_resume
SELECT * FROM weather_cache_resume
