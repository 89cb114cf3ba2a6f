-- uses: decode_transfers
-- Transfer records (copies once) that fail decoding, raw.
SELECT r.partition, r."offset", make_timestamp(epoch_us(r."timestamp")) AS "timestamp", r.key, r.value
FROM (SELECT DISTINCT ON (partition, "offset") * FROM transfer_records) r
ANTI JOIN decode_transfers d ON d.partition = r.partition AND d."offset" = r."offset"
