SELECT (SELECT count(*) FROM houses_raw) AS raw_rows,
    (SELECT count(*) FROM clean) AS clean_rows,
    (SELECT count(*) FROM shaped) AS in_range_rows,
    (SELECT count(*) FROM shaped WHERE house_id < 0 OR population < 0) AS rejected_rows,
    (SELECT count(*) FROM published) AS stored_rows
