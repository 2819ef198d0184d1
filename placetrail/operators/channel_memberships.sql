WITH memb AS (
  SELECT DISTINCT e.event."user" AS user_id, e.event.subscription_channel AS channel_id
  FROM geo_events e
  WHERE e.event_type = 'subscription' AND e.event."user" IS NOT NULL AND e.event.subscription_channel IS NOT NULL
)
SELECT * FROM memb
