"""Machine learning models and similarity search over the stored forecasts."""
