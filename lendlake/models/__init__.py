"""Models trained on the lending history."""
