"""Ingest delivered pings and boundaries into warehouse tables."""
