-- The relation source_lines with each line's record, if it is one, and whether it is bad.
SELECT *, record IS NULL AND NOT regexp_full_match(line, '[\s\p{Z}]*') AS is_bad
FROM (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::json END AS record FROM source_lines
)
