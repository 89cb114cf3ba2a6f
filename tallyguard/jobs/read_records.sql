-- The transfer topic as envelope rows, one per (partition, offset).
SELECT key, value, make_timestamp(epoch_us("timestamp")) AS "timestamp", partition, "offset"
FROM (SELECT DISTINCT ON (partition, "offset") * FROM transfer_records)
