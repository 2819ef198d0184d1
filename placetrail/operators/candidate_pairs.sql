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
cur AS (
  SELECT user_id, city AS act_city, timezone, ts AS last_ts, timezone(timezone, timezone('UTC', ts)) AS local_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn FROM placed) WHERE rn = 1
),
days AS (SELECT DISTINCT user_id, city, CAST(ts AS DATE) AS day FROM placed),
isl AS (
  SELECT user_id, city, day, day - CAST(row_number() OVER (PARTITION BY user_id, city ORDER BY day) AS INTEGER) AS grp FROM days
),
streaks AS (
  SELECT user_id, city, min(day) AS start_day, max(day) AS end_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS days
  FROM isl GROUP BY user_id, city, grp
),
home AS (
  SELECT user_id, city AS home_city, end_day, days FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY end_day DESC, days DESC, city DESC) AS rn
    FROM streaks WHERE days >= 27) WHERE rn = 1
),
seq AS (
  SELECT user_id, city, ts, event_id,
         lag(city) OVER (PARTITION BY user_id ORDER BY ts, event_id, city) AS prev_city
  FROM placed
),
starts AS (SELECT * FROM seq WHERE prev_city IS NULL OR prev_city <> city),
travel AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS travel_count, list(city ORDER BY ts, event_id, city) AS travel_array
  FROM starts GROUP BY user_id
),
um AS (
  SELECT c.user_id, c.act_city, h.home_city, t.travel_count, t.travel_array, c.local_time
  FROM cur c LEFT JOIN home h USING (user_id) LEFT JOIN travel t USING (user_id)
),
memb AS (
  SELECT DISTINCT e.event."user" AS user_id, e.event.subscription_channel AS channel_id
  FROM geo_events e
  WHERE e.event_type = 'subscription' AND e.event."user" IS NOT NULL AND e.event.subscription_channel IS NOT NULL
)
SELECT DISTINCT m1.user_id AS user_left, m2.user_id AS user_right, u1.act_city AS zone_id
FROM memb m1 JOIN memb m2 ON m1.channel_id = m2.channel_id AND m1.user_id < m2.user_id
JOIN um u1 ON u1.user_id = m1.user_id JOIN um u2 ON u2.user_id = m2.user_id AND u1.act_city = u2.act_city
