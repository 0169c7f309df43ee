"""Models trained on ratings and tags."""
