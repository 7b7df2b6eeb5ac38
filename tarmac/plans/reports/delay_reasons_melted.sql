-- The delay causes with one row per cause.
-- Uses: delay_reasons
SELECT
    airline, year,
    unnest(['Carrier', 'Weather', 'NAS / Air Traffic', 'Security', 'Late Aircraft']) AS delay_type,
    unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_ac_delay]) AS avg_minutes
FROM delay_reasons
