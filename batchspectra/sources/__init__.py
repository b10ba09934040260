"""Readers and writers for snapshots, CSV exports, serving tables and saved models."""
