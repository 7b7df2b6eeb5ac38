-- The first directory entry of each served US airport.
SELECT
    iata_code AS airport_code,
    name AS airport_name,
    municipality AS city,
    string_split(iso_region, '-')[2] AS state,
    if(isnan(latitude_deg), NULL, latitude_deg) AS latitude,
    if(isnan(longitude_deg), NULL, longitude_deg) AS longitude,
    if(isnan(elevation_ft), NULL, elevation_ft) AS elevation_ft,
    type AS airport_type
FROM raw_airports
WHERE iso_country = 'US'
    AND type IN ('large_airport', 'medium_airport', 'small_airport')
    AND regexp_matches(iata_code, '[^\t-\r\x{85}\pZ]')
QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY row_id) = 1
