"""Shared utilities for file system access, working directories and small DataFrames."""
