WITH entries AS ${loadable_airports},
pairs AS (
    SELECT uploaded_at AS later, lag(uploaded_at) OVER (ORDER BY uploaded_at) AS earlier
    FROM (SELECT DISTINCT uploaded_at FROM entries)
    QUALIFY earlier IS NOT NULL
),
new AS (SELECT later, AirportCode, CountryName, Region FROM pairs JOIN entries ON uploaded_at = later),
old AS (SELECT later, AirportCode, CountryName, Region FROM pairs JOIN entries ON uploaded_at = earlier)
SELECT later AS uploaded_at, 'added' AS change_type, AirportCode, CountryName, Region FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT later, 'removed', AirportCode, CountryName, Region FROM (FROM old EXCEPT FROM new)
