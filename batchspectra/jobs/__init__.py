"""Batch jobs that write tables. Each takes its paths and run time as arguments."""
