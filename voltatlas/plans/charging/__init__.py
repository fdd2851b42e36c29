"""Reports on the charging stations table: supply, sites, district names and office matching."""
