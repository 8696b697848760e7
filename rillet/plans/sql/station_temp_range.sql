-- Lowest TMIN and highest TMAX per station, side by side, in degrees Fahrenheit.
SELECT station_id,
       min(CASE WHEN kind = 'TMIN' THEN tenths_c * 0.18 + 32 END) AS min_f,
       max(CASE WHEN kind = 'TMAX' THEN tenths_c * 0.18 + 32 END) AS max_f
FROM readings
WHERE kind IN ('TMIN', 'TMAX') AND tenths_c IS NOT NULL
GROUP BY station_id
