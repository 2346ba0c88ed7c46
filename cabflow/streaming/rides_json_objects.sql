-- Records of topic 'rides' whose value is a JSON object, with record time in UTC.
SELECT "partition", "offset", key, value, timezone('UTC', "timestamp") AS ts
FROM ride_messages
WHERE topic = 'rides' AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
