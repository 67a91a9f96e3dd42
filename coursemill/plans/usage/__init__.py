"""Platform usage metrics derived from the access log: visits, video engagement, sessions and totals."""
