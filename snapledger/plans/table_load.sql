SELECT * FROM ({{insert_faults}}) QUALIFY faults <> '' OR max(faults) OVER () = ''
