SELECT count(*) AS stored_rows FROM published
