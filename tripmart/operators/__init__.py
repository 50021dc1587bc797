"""Generic DataFrame operators: normalisation, schema inference, skew-resistant joins, value counts and graphs."""
