"""Statistical models of the epidemic: fits per source and country, forecasts, and peer groups."""
