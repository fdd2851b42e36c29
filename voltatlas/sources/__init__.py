"""Data sources: Parquet tables, the landing zone and its workbooks."""
