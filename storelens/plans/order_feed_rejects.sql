-- Order messages whose payload is null, blank or not a JSON object.
SELECT feed_offset, feed_partition, arrival_time, payload FROM order_feed
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(CASE WHEN json_valid(payload) THEN payload END) <> 'OBJECT'
