-- Readings of kind TMIN.
SELECT station_id, obs_date, kind, tenths_c FROM readings WHERE kind = 'TMIN'
