SELECT *
FROM (VALUES
    (1, 'year', 'when_where', 'int'),
    (2, 'month', 'when_where', 'int'),
    (3, 'day', 'when_where', 'int'),
    (4, 'hour', 'unread', 'int'),
    (5, 'minute', 'when_where', 'int'),
    (6, 'second', 'when_where', 'int'),
    (7, 'validity_number', 'unread', 'int'),
    (8, 'cause_code', 'label', 'string'),
    (9, 'earthquake_magnitude', 'measure', 'double'),
    (10, 'deposits_num', 'measure', 'int'),
    (11, 'country', 'label', 'string'),
    (12, 'location', 'label', 'string'),
    (13, 'latitude', 'when_where', 'double'),
    (14, 'longitude', 'when_where', 'double'),
    (15, 'max_water_height', 'measure', 'double'),
    (16, 'runups_num', 'measure', 'int'),
    (17, 'iida_magnitude', 'measure', 'double'),
    (18, 'intensity', 'measure', 'double'),
    (19, 'total_deaths', 'measure', 'int'),
    (20, 'total_missing', 'measure', 'int'),
    (21, 'total_missing_desc', 'description', 'string'),
    (22, 'total_injuries', 'measure', 'int'),
    (23, 'total_damage', 'measure', 'double'),
    (24, 'total_damage_desc', 'description', 'string'),
    (25, 'total_houses_destroyed', 'measure', 'int'),
    (26, 'total_houses_damaged', 'measure', 'int')
) AS rules(field_no, field, kind, data_type)
