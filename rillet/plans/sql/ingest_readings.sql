-- The first four fields of readings that hold a value.
SELECT station_id, obs_date, kind, tenths_c FROM readings WHERE tenths_c IS NOT NULL
