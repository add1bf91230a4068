SELECT * EXCLUDE (faults) FROM ({{table_load}}) WHERE faults = ''
