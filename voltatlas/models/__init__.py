"""Features, estimators and saved models, built on Spark ML."""
