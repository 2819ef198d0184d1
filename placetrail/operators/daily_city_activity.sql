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
)
SELECT city AS region_id, date,
  CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS reactions,
  CAST(count(*) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS subscriptions,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ecx WHERE city IS NOT NULL GROUP BY 1, 2
