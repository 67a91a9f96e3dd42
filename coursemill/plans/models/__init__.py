"""Models trained on the access log."""
