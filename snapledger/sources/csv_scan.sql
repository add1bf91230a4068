SELECT * EXCLUDE (snapshot_id) FROM ({{csv_records}})
