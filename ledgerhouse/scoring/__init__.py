"""Machine learning models, each trained on historical data only and evaluated out of time."""
