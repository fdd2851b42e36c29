"""Bronze layer: reports on ingested, missing and invalid data."""
