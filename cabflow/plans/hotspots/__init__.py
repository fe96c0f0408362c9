"""Hotspot detection for pickups, drop-offs and stays."""
