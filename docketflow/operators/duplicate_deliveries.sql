-- Sequence numbers delivered in two or more distinct batches.
WITH r AS (SELECT batch_id, received_at, unnest(records) AS rec FROM stream_batches)
SELECT rec.kinesis.sequenceNumber AS sequence_number, count(DISTINCT batch_id) AS deliveries,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM r WHERE rec.kinesis.sequenceNumber IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT batch_id) >= 2
