"""Models trained on stored rides and moves."""
