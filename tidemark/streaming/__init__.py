"""Streaming jobs: process the files that have arrived since the last run, then stop."""
