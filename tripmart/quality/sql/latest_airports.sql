SELECT AirportCode, CountryName, Region FROM ${loadable_airports} QUALIFY uploaded_at = max(uploaded_at) OVER ()
