"""Structured Streaming jobs over feeds of new and corrected payments."""
