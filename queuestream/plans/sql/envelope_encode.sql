-- The events table encoded as envelope JSON text, Transaction nested.
WITH base AS (
  SELECT *, md5(event_id::VARCHAR) AS tid,
         strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') || '0Z' AS iso,
         round(value * 100)::INTEGER AS cents
  FROM events
)
SELECT event_id::VARCHAR AS id,
       to_json({'customerid': 'C' || user_id, 'datacontenttype': 'application/json', 'id': event_id::VARCHAR,
                'producttype': 'web', 'source': '/events', 'specversion': '1.0', 'subject': 'Event',
                'time': iso, 'traceid': tid,
                'traceparent': '00-' || tid || '-' || substr(md5(tid), 1, 16) || '-01', 'type': event_type,
                'Transaction': {'BaseAmount': cents, 'CustomerAmount': cents + (props ->> 'k')::INTEGER,
                                'Date': iso}})::VARCHAR AS body
FROM base
