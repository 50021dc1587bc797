-- Each record of the airport uploads that a load would take.
WITH source_lines AS (SELECT * FROM airport_feed),
loadable AS (
    SELECT * FROM ${judged_lines}
    WINDOW upload AS (PARTITION BY uploaded_at)
    QUALIFY NOT bool_or(is_bad) OVER upload AND bool_or(len(json_keys(record)) > 0) OVER upload
)
SELECT uploaded_at, record ->> '$.AirportCode' AS AirportCode, record ->> '$.CountryName' AS CountryName, record ->> '$.Region' AS Region
FROM loadable
WHERE record IS NOT NULL
