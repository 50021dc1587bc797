SELECT object_key, status, if(status = 'ok', layout, NULL) AS layout, if(status = 'ok', len(records), NULL) AS record_count
FROM ${judged_uploads}
