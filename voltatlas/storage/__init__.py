"""Output storage: Parquet datasets, catalog tables and the cluster's shared scratch directory."""
