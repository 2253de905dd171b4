"""Structured Streaming jobs over the rating feed and the credits table."""
