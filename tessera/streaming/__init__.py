"""Structured Streaming jobs over folders of arriving access-log and rating files."""
