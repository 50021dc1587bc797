SELECT AirportCode, CountryName, Region FROM airports
