WITH RECURSIVE entries AS (
    SELECT DISTINCT house_id,
        trim(regexp_replace(lower(full_address), '[^\pL\p{Nd}]+', ' ', 'g'), ' ') AS key
    FROM clean WHERE house_id > 0
),
links AS (
    SELECT a.house_id AS here, b.house_id AS there FROM entries a JOIN entries b USING (key)
    WHERE regexp_matches(key, '\p{Nd}')
),
reached(house_id, other) AS (
    SELECT house_id, house_id FROM entries
    UNION
    SELECT house_id, there FROM reached JOIN links ON other = here
)
SELECT house_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY house_id
