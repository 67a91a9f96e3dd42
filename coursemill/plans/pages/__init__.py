"""Course site pages for a single learner, looked up by login name and class."""
