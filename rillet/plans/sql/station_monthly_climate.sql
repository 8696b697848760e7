-- Monthly climate of each station from readings without a quality flag.
SELECT station_id, obs_date[1:6] AS month, avg(tenths_c * 0.18 + 32) FILTER (kind = 'TMAX') AS mean_high_f,
       avg(tenths_c * 0.18 + 32) FILTER (kind = 'TMIN') AS mean_low_f, sum(tenths_c / 10) FILTER (kind = 'PRCP') AS precipitation_mm
FROM (SELECT DISTINCT station_id, obs_date, kind, tenths_c FROM readings
      WHERE kind IN ('TMAX', 'TMIN', 'PRCP') AND tenths_c IS NOT NULL AND q_flag IS NULL)
GROUP BY 1, 2
