"""End-to-end refresh pipeline, from landing zone workbooks to published predictions."""
