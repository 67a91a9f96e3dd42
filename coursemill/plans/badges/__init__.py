"""Compute engagement metrics, points, levels, passed units and medals from the access log."""
