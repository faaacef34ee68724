-- One row per delivered stream record, 0-based position.
WITH r AS (SELECT batch_id, unnest(records) AS rec, generate_subscripts(records, 1) - 1 AS position
           FROM stream_batches)
SELECT batch_id, CAST(position AS INTEGER) AS position, rec.kinesis.sequenceNumber AS sequence_number,
       rec.kinesis.data AS data, rec.kinesis.approximateArrivalTimestamp AS arrived_at
FROM r
