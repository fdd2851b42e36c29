"""Reports on the registration store: data quality, adoption, growth and totals."""
