-- Records of topic 'rides_csv' with a value, split on ', '.
SELECT "partition", "offset", key, value, timezone('UTC', "timestamp") AS ts,
       string_split(value, ', ') AS f
FROM ride_messages WHERE topic = 'rides_csv' AND value IS NOT NULL
