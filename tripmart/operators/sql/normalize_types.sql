SELECT
    record_no,
    if(isnan(price.amount), NULL, price.amount) AS price_amount,
    if(isnan(price.taxes.airport), NULL, price.taxes.airport) AS price_taxes_airport,
    if(isnan(price.taxes.fuel), NULL, price.taxes.fuel::double) AS price_taxes_fuel,
    seats::bigint AS seats,
    refundable::tinyint AS refundable
FROM fare_quotes
