-- One row per cell of the adult export, keys aside.
SELECT * FROM adult_export UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, event_name))))
