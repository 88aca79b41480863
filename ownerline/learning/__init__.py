"""Feature engineering and model training with Spark ML."""
