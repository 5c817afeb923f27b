"""Models trained on the one-minute features."""
