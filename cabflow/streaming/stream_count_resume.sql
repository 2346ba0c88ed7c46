SELECT key, count(*) AS count FROM ride_messages
WHERE topic = 'rides' AND key IS NOT NULL AND value IS NOT NULL GROUP BY key
