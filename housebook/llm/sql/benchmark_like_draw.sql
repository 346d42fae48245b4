WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents
    UNION ALL
    SELECT NULL, true, text FROM benchmark
), worded AS (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), neighbours AS (
    SELECT doc_id, is_target, unnest(words) AS word, unnest(words[2:]) AS next_word FROM worded
), features AS (
    SELECT doc_id, is_target, word AS feature FROM neighbours
    UNION ALL
    SELECT doc_id, is_target, word || ' ' || next_word FROM neighbours WHERE next_word IS NOT NULL
), spelled AS (
    -- CRC-32 takes in a byte and then makes eight steps, one for each of its bits.
    SELECT feature, flatten(
        [[CAST('0x' || digits AS BIGINT), 0, 0, 0, 0, 0, 0, 0]
            FOR digits IN regexp_extract_all(hex(encode(feature)), '..')]) AS steps
    FROM (SELECT DISTINCT feature FROM features)
), buckets AS (
    -- 3988292384 is the reversed polynomial of CRC-32, and 4294967295 has all 32 bits set.
    SELECT feature, xor(4294967295, list_reduce(
        list_prepend(4294967295, steps),
        lambda crc, taken: xor(xor(crc, taken) >> 1, (xor(crc, taken) & 1) * 3988292384)
    )) % 10000 AS bucket
    FROM spelled
), hashed AS MATERIALIZED (
    SELECT doc_id, is_target, bucket FROM features JOIN buckets USING (feature)
), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
    FROM hashed GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        CAST((t + 1) * (sum(s) OVER () + 10000) AS DOUBLE)
        / CAST((s + 1) * (sum(t) OVER () + 10000) AS DOUBLE))) AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(*) AS features, CAST(floor(sum(gain) / count(*)) AS BIGINT) AS mean_gain
    FROM hashed JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(features, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
        CAST(CAST('0x' || left(sha256('7:' || doc_id), 8) AS BIGINT) AS DOUBLE) AS h,
        weight + CAST(floor(-1000 * ln(-ln((h + 0.5) / 4294967296))) AS BIGINT) AS score,
        len(words) AS n_words, n_words >= 20 AS is_eligible
    FROM worded LEFT JOIN weighed USING (doc_id) WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY is_eligible ORDER BY score DESC, doc_id) AS place,
        25 * count(*) OVER (PARTITION BY is_eligible) // 100 AS drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score,
    CASE WHEN is_eligible AND place <= drawn THEN place END AS rank, n_words
FROM placed
