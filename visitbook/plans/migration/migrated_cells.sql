-- One row per cell of the migrated adult export, keys aside.
SELECT * FROM adult_migrated UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id,
    event_name))))
