"""Analytics beyond the marts: city time series, country aggregates, forecast skill and regions."""
