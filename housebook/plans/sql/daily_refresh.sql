SELECT * EXCLUDE (file_id) FROM published_files
