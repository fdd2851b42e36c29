"""Serving layer: planning dashboard data, computed in batch for all districts."""
