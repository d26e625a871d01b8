"""Scans: stored tables, landing folders, topic logs and databases."""
