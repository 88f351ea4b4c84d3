"""Data layer for the operations dashboard: a monthly cube, slice filters and panel queries."""
