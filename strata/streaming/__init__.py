"""Structured Streaming jobs: raw lines arrive as files and flow into silver and gold."""
