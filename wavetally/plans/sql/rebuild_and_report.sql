-- After a reset and a load, each loaded record is one row of every table and of every join.
WITH loaded AS (${load_catalog}),
     stored_events AS (FROM loaded),
     stored_tsunamis AS (FROM loaded),
     stored_damages AS (FROM loaded),
     linked_tsunamis AS (FROM loaded),
     damage_chain AS (FROM loaded)
SELECT * FROM (${export_reports})
