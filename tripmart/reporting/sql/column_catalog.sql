WITH enriched AS ${int_transactions_enriched},
cells AS (
    SELECT 'bookings' AS relation, * FROM (SELECT COLUMNS(*)::varchar FROM bookings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'airports', * FROM (SELECT COLUMNS(*)::varchar FROM airports) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'stg_locations', * FROM (SELECT COLUMNS(*)::varchar FROM ${stg_locations}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'stg_transactions', * FROM (SELECT COLUMNS(*)::varchar FROM ${stg_transactions}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'int_transactions_enriched', * FROM (SELECT COLUMNS(*)::varchar FROM enriched) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'mart_transactions_summary', *
    FROM (SELECT COLUMNS(*)::varchar FROM ${mart_transactions_summary}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
layouts (relation, columns) AS (
    VALUES
        ('bookings', 'UniqueId TransactionDateUTC:timestamp_ntz Itinerary OriginAirportCode DestinationAirportCode OneWayOrReturn Segment'),
        ('airports', 'AirportCode CountryName Region'),
        ('stg_locations', 'AirportCode CountryName Region'),
        ('stg_transactions', 'UniqueId TransactionDateUTC:timestamp_ntz OriginAirportCode DestinationAirportCode Itinerary OneWayOrReturn '
            || 'DepartureAirportCode ArrivalAirportCode SegmentNumber:int LegNumber:int NumberOfPassengers:int'),
        ('int_transactions_enriched', 'UniqueId TransactionDateUTC:timestamp_ntz OriginAirportCode DestinationAirportCode Itinerary OneWayOrReturn '
            || 'DepartureAirportCode ArrivalAirportCode SegmentNumber:int LegNumber:int NumberOfPassengers:int '
            || 'OriginCountry DestinationCountry NumberOfSegments:bigint JourneyType'),
        ('mart_transactions_summary', 'OriginCountry TransactionCount:bigint DomesticTransactions:bigint InternationalTransactions:bigint '
            || 'AverageSegmentsPerTransaction:double')
),
described AS (
    SELECT relation, split_part(item, ':', 1) AS column_name, ordinal, coalesce(nullif(split_part(item, ':', 2), ''), 'string') AS data_type
    FROM (
        SELECT relation, unnest(string_split(columns, ' ')) AS item, generate_subscripts(string_split(columns, ' '), 1)::int AS ordinal
        FROM layouts
    )
)
SELECT
    relation, column_name, ordinal, data_type,
    count(cells.relation) AS row_count,
    count(cells.relation) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM described LEFT JOIN cells USING (relation, column_name)
GROUP BY relation, column_name, ordinal, data_type
