SELECT * EXCLUDE (export_date) FROM published_exports
WHERE export_date = (SELECT max(export_date) FROM house_exports)
