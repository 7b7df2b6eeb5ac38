-- The two ends of each busy route.
-- Uses: delays_by_route
SELECT
    origin || '-' || dest AS route_id,
    origin, dest,
    unnest([1, 2]) AS path_order,
    unnest([origin, dest]) AS airport_code,
    unnest([origin_lat, dest_lat]) AS latitude,
    unnest([origin_lon, dest_lon]) AS longitude,
    total_flights, delay_rate, avg_delay_mins
FROM delays_by_route
