-- Lowest TMIN per station as report lines, by station.
SELECT row_number() OVER (ORDER BY station_id)::BIGINT AS pos,
       station_id || ' minimum temperature: ' || printf('%.2f', temp_f) || ' F' AS line
FROM (
    SELECT station_id, min(tenths_c * 0.18 + 32) AS temp_f
    FROM readings WHERE kind = 'TMIN' AND tenths_c IS NOT NULL GROUP BY station_id
)
ORDER BY pos
