"""Gold layer: the training history, the inference snapshot and the city lookup."""
