SELECT d.id AS damage_id, t.*, d.* EXCLUDE (id, tsunami_id)
FROM stored_damages d
JOIN linked_tsunamis t ON t.tsunami_id = d.tsunami_id
