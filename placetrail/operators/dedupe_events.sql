SELECT event_id, event, event_type, lat, lon, date FROM (
  SELECT *, row_number() OVER (PARTITION BY event
    ORDER BY (lat IS NOT NULL AND lon IS NOT NULL) DESC, date, lat, lon, event_id, event_type) AS rn
  FROM geo_events) WHERE rn = 1
