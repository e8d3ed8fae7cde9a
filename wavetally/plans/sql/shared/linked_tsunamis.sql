SELECT t.id AS tsunami_id, t.event_id, e.* EXCLUDE (id), t.* EXCLUDE (id, event_id)
FROM stored_tsunamis t
JOIN stored_events e ON e.id = t.event_id
