SELECT least(f, t) AS user_a, greatest(f, t) AS user_b,
  CAST(count(*) FILTER (WHERE f < t) AS BIGINT) AS a_to_b, CAST(count(*) FILTER (WHERE f > t) AS BIGINT) AS b_to_a
FROM (SELECT DISTINCT event, event.message_from AS f, event.message_to AS t FROM geo_events
      WHERE event.message_from IS NOT NULL AND event.message_to IS NOT NULL AND event.message_from <> event.message_to)
GROUP BY 1, 2
