SELECT record_no, to_json(cabins)::varchar AS cabins, to_json(legs)::varchar AS legs FROM fare_quotes
