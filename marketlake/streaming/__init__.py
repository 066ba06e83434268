"""Structured Streaming jobs: continuous warehouse loads and landing-file writers."""
