"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one output folder and resumes from the checkpoint when
restarted with that folder. No job uses a watermark, because late rows must never be dropped.
"""
