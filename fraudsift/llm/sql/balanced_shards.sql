-- Documents laid end to end by id; each goes to the 24th of all bytes in which its middle lies.
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents
), summed AS (
    SELECT *, (sum(size) OVER (ORDER BY doc_id) - size)::BIGINT AS byte_start,
           sum(size) OVER () AS total
    FROM sized
), cut AS (
    SELECT *, ((2 * byte_start + size) * 24 // (2 * total))::INTEGER AS shard FROM summed
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
       byte_start
FROM cut
