-- Lowest TMIN per station in degrees Fahrenheit.
SELECT station_id, min(tenths_c * 0.18 + 32) AS temp_f
FROM readings
WHERE kind = 'TMIN' AND tenths_c IS NOT NULL
GROUP BY station_id
ORDER BY station_id
