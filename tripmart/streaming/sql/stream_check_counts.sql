SELECT
    object_key,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_bad) AS bad_lines,
    sum(elements)::bigint AS segments,
    sum(if(UniqueId IS NULL, elements, 0))::bigint AS null_id_segments,
    count(*) FILTER (is_record AND NOT coalesce(OriginAirportCode IN (SELECT AirportCode FROM airports), false)) AS unlisted_origins,
    if(bad_lines > 0 OR null_id_segments > 0, 'fail', 'pass') AS status
FROM (SELECT *, CASE WHEN json_valid(Segment) THEN json_array_length(Segment) ELSE 0 END AS elements FROM ${feed_lines})
GROUP BY object_key
