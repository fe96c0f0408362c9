"""Reports on GPS pings and vehicle tracks."""
