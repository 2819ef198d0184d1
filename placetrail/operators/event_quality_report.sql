WITH b AS (
  SELECT e.*, (CASE WHEN regexp_full_match(coalesce(e.event.datetime, e.event.message_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(coalesce(e.event.datetime, e.event.message_ts) AS TIMESTAMP) END) AS ts, coalesce(e.event.message_from, e.event.reaction_from, e.event."user") AS actor FROM geo_events e),
c AS (SELECT date, CAST(sum(n) - count(*) AS BIGINT) AS exact_copies FROM (
  SELECT date, count(*) AS n FROM geo_events GROUP BY event_id, event, event_type, lat, lon, date) GROUP BY date)
SELECT b.date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events, any_value(c.exact_copies) AS exact_copies,
  CAST(count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS BIGINT) AS unlocated,
  CAST(count(*) FILTER (WHERE lat = 0 AND lon = 0) AS BIGINT) AS zero_position,
  CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS bad_time,
  CAST(count(*) FILTER (WHERE actor IS NULL) AS BIGINT) AS no_actor,
  CAST(count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ts AS DATE) < b.date) AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS reactions,
  CAST(count(*) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS subscriptions
FROM b JOIN c USING (date) GROUP BY b.date
