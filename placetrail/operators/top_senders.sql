WITH s AS (
  SELECT event.message_from AS user_id, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT event.message_to) AS BIGINT) AS recipients
  FROM (SELECT DISTINCT event FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL)
  GROUP BY 1)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY messages DESC) AS INTEGER) AS rank FROM s) WHERE rank <= 100
