SELECT * FROM published_files
