"""Service indicators: chart data for trips, stays, flows and speeds."""
