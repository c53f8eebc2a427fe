"""Structured Streaming jobs: alerting and snapshot landing as poll runs arrive."""
