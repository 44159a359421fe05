"""Structured Streaming jobs over the event trace and the login feed."""
