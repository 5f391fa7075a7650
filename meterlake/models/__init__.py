"""Model fitting and forecasting from sufficient statistics that Spark aggregates over all trips."""
