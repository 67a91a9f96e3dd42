"""Reports on courses, assignments and submissions."""
