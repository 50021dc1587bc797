-- Each record of the sound uploads.
SELECT object_key, layout, generate_subscripts(records, 1)::int AS record_no, unnest(records)::json AS record
FROM ${judged_uploads}
WHERE status = 'ok'
