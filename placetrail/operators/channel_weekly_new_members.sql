SELECT channel_id, CAST(date_trunc('week', first_day) AS DATE) AS week, CAST(count(*) AS BIGINT) AS new_members FROM (
  SELECT e.event."user" AS user_id, e.event.subscription_channel AS channel_id, min(e.date) AS first_day
  FROM geo_events e
  WHERE e.event_type = 'subscription' AND e.event."user" IS NOT NULL AND e.event.subscription_channel IS NOT NULL
  GROUP BY 1, 2) GROUP BY 1, 2
