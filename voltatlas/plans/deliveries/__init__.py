"""Validate deliveries that arrive already extracted to text, and merge them into the store."""
