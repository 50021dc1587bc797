SELECT
    record_no, booking_ref, route.origin AS route_origin, route.destination AS route_destination,
    price.currency AS price_currency, price.amount AS price_amount,
    price.taxes.airport AS price_taxes_airport, price.taxes.fuel AS price_taxes_fuel,
    * EXCLUDE (record_no, booking_ref, route, price)
FROM fare_quotes
