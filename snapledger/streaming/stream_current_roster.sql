SELECT * EXCLUDE (fault), fault IS NOT NULL AS used_fallback
FROM ({{polled_rosters}})
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, request_id DESC) = 1
