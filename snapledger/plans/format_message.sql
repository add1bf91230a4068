SELECT name, craft, count(*) AS mentions,
       name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message
FROM ({{fan_out}})
GROUP BY name, craft
