"""Audits, repairs and migrations for a stored trip table."""
