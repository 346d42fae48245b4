SELECT raw.house_id AS raw_house_id, house_id, raw.communal_service_id AS raw_service_id,
    communal_service_id, latitude, longitude
FROM parsed
