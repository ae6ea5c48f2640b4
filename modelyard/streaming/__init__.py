"""Structured Streaming jobs whose results are unaffected by batch boundaries, duplicate deliveries or restarts."""
