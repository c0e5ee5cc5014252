"""Structured Streaming jobs that process incident records as they arrive in a landing folder."""
