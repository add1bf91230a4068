SELECT request_id, pos::BIGINT AS pos,
       name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message,
       used_fallback
FROM (
    SELECT request_id, pos, craft, name, false AS used_fallback FROM ({{fan_out}})
    UNION ALL
    SELECT request_id, pos, craft, name, true
    FROM ({{parsed_polls}})
    JOIN roster_fallback ON fault IS NOT NULL
)
