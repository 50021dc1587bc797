"""Analytics built on the models: business queries, markets, trends, the route network, estimates and forecasts."""
