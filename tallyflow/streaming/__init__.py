"""Structured Streaming jobs: producers, store writers and live views."""
