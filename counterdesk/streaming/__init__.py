"""Structured Streaming jobs: intake, classification, commands, counts, dialog."""
