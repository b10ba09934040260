"""Solvers whose input size depends on the number of channels, not the number of rows."""
