"""Jobs that build the trip, ride and speed tables."""
