-- Highest TMAX per station in degrees Fahrenheit.
SELECT station_id, max(tenths_c * 0.18 + 32) AS temp_f
FROM readings
WHERE kind = 'TMAX' AND tenths_c IS NOT NULL
GROUP BY station_id
ORDER BY station_id
