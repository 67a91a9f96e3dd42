"""Learner completion counts, their distribution within each class, and weekly attendance."""
