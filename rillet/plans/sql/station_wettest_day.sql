-- Per station, the day with the most precipitation (ties to the earliest day), in mm.
SELECT station_id,
       arg_max(obs_date, (tenths_c, -TRY_CAST(obs_date AS BIGINT))) AS obs_date,
       max(tenths_c) / 10.0 AS prcp_mm
FROM readings
WHERE kind = 'PRCP' AND tenths_c IS NOT NULL
GROUP BY station_id
ORDER BY station_id
