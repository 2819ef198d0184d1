SELECT * FROM (
  SELECT e.event_id, e.event_type, CAST((CASE WHEN regexp_full_match(coalesce(e.event.datetime, e.event.message_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(coalesce(e.event.datetime, e.event.message_ts) AS TIMESTAMP) END) AS DATE) AS event_day, e.date, CAST(e.date - CAST((CASE WHEN regexp_full_match(coalesce(e.event.datetime, e.event.message_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(coalesce(e.event.datetime, e.event.message_ts) AS TIMESTAMP) END) AS DATE) AS INTEGER) AS days_late
  FROM geo_events e) WHERE event_day IS NOT NULL AND event_day <> date
