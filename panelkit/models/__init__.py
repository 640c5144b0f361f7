"""Statistical jobs over the panel: forecasts, repairs, interpolation, clusters, R estimates."""
