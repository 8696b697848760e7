-- Every reading with a value, in degrees Fahrenheit.
SELECT station_id, obs_date, kind, tenths_c * 0.18 + 32 AS temp_f
FROM readings
WHERE tenths_c IS NOT NULL
