SELECT id, latitude, longitude
FROM placed_events
