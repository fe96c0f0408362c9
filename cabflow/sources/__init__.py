"""Readers for raw input data, and the warehouse tables that jobs write."""
