WITH counts AS (
    SELECT file_id, count(*) AS records, count_if(len(fields) < len(header)) AS short,
        count_if(len(fields) > len(header)) AS long
    FROM file_records GROUP BY file_id
)
SELECT file_id,
    CASE hex(content)[:4] WHEN 'FFFE' THEN 'LE' WHEN 'FEFF' THEN 'BE' ELSE 'none' END AS byte_order,
    CASE WHEN octet_length(content) = 0 THEN 'empty'
        WHEN header IS NULL THEN 'unreadable'
        WHEN list_has_all(header, ['maintenance_year', 'square', 'region', 'full_address'])
            THEN 'ok'
        ELSE 'missing_required' END AS status,
    coalesce(records, 0) AS record_count,
    coalesce(short, 0)::BIGINT AS short_records,
    coalesce(long, 0)::BIGINT AS long_records,
    CASE WHEN header IS NOT NULL THEN coalesce(array_to_string(list_filter([
        'address', 'communal_service_id', 'description', 'full_address', 'house_id', 'latitude',
        'locality_name', 'longitude', 'maintenance_year', 'population', 'region', 'square'
    ], lambda name: NOT list_contains(header, name)), ','), '') END AS missing_columns,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM house_files LEFT JOIN file_headers USING (file_id) LEFT JOIN counts USING (file_id)
