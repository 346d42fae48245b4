WITH keys AS (
    SELECT region, locality_name,
        trim(regexp_replace(lower(address), '[^\pL\p{Nd}]+', ' ', 'g'), ' ') AS key,
        count(*) AS rows
    FROM clean WHERE key <> '' GROUP BY ALL
),
numbered AS (SELECT *, regexp_extract_all(key, '\p{Nd}+') AS numbers FROM keys)
SELECT region, locality_name, a.key AS key_a, b.key AS key_b, a.rows AS rows_a, b.rows AS rows_b
FROM numbered a JOIN numbered b USING (region, locality_name, numbers)
WHERE a.key < b.key AND abs(length(a.key) - length(b.key)) <= 1 AND len(list_filter(
    range(1, greatest(length(a.key), length(b.key)) + 1),
    lambda i: a.key[:i - 1] = b.key[:i - 1] AND (
        a.key[i + 1:] = b.key[i + 1:] OR a.key[i + 1:] = b.key[i:] OR a.key[i:] = b.key[i + 1:])
)) > 0
