WITH raw AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, e.* FROM geo_events e
),
ranked AS (
  SELECT r.rid, p.city, p.timezone, (2 * 6371.0 * asin(CASE WHEN sqrt((pow(sin(radians(p.lat - r.lat) / 2), 2) + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - r.lon) / 2), 2))) > 1 THEN 1 ELSE sqrt((pow(sin(radians(p.lat - r.lat) / 2), 2) + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - r.lon) / 2), 2))) END)) AS dist,
         row_number() OVER (PARTITION BY r.rid ORDER BY (2 * 6371.0 * asin(CASE WHEN sqrt((pow(sin(radians(p.lat - r.lat) / 2), 2) + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - r.lon) / 2), 2))) > 1 THEN 1 ELSE sqrt((pow(sin(radians(p.lat - r.lat) / 2), 2) + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - r.lon) / 2), 2))) END)), p.city, p.timezone) AS rn
  FROM raw r JOIN geo_cities p
    ON r.lat IS NOT NULL AND r.lon IS NOT NULL AND p.lat IS NOT NULL AND p.lng IS NOT NULL
),
near AS (
  SELECT r.*, k.dist, k.city, k.timezone FROM raw r LEFT JOIN ranked k ON k.rid = r.rid AND k.rn = 1
),
ec AS (
  SELECT event_id, event, event_type, lat, lon, date, dist, city, timezone FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event
      ORDER BY (lat IS NOT NULL AND lon IS NOT NULL) DESC, dist NULLS LAST, date, event_id,
               event_type, lat, lon) AS keep
    FROM near) WHERE keep = 1
),
ecx AS (
  SELECT e.*, coalesce(e.event.message_from, e.event.reaction_from, e.event."user") AS user_id, (CASE WHEN regexp_full_match(coalesce(e.event.datetime, e.event.message_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(coalesce(e.event.datetime, e.event.message_ts) AS TIMESTAMP) END) AS ts FROM ec e
),
placed AS (
  SELECT * FROM ecx WHERE user_id IS NOT NULL AND city IS NOT NULL AND timezone IS NOT NULL AND ts IS NOT NULL
),
lmc AS (
  SELECT user_id, city AS act_city, mts AS last_message_ts FROM (
    SELECT e.event.message_from AS user_id, e.city, (CASE WHEN regexp_full_match(e.event.message_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(e.event.message_ts AS TIMESTAMP) END) AS mts, e.event_id,
           row_number() OVER (PARTITION BY e.event.message_from ORDER BY (CASE WHEN regexp_full_match(e.event.message_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(e.event.message_ts AS TIMESTAMP) END) DESC, e.event_id DESC) AS rn
    FROM ec e
    WHERE e.event.message_from IS NOT NULL AND e.city IS NOT NULL AND (CASE WHEN regexp_full_match(e.event.message_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(e.event.message_ts AS TIMESTAMP) END) IS NOT NULL
  ) WHERE rn = 1
),
actors AS (SELECT * FROM ecx WHERE user_id IS NOT NULL),
regrow AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY user_id ORDER BY date, ts NULLS LAST, event_id, event.message_id, event.message_to, event.reaction_type, event.subscription_channel) AS rn FROM actors a
  ) WHERE rn = 1
),
imp AS (
  SELECT a.event_id, a.user_id, a.event_type, a.date,
         CAST(date_trunc('week', a.date) AS DATE) AS week, CAST(date_trunc('month', a.date) AS DATE) AS month,
         coalesce(a.city, l.act_city) AS region_id, a.city IS NULL AS imputed,
         (a.date = g.date AND a.ts IS NOT DISTINCT FROM g.ts AND a.event_id = g.event_id AND hash(a.event) = hash(g.event)) AS is_registration
  FROM actors a JOIN lmc l ON l.user_id = a.user_id LEFT JOIN regrow g ON g.user_id = a.user_id
  WHERE coalesce(a.city, l.act_city) IS NOT NULL
)
SELECT * FROM imp
