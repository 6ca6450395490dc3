"""Readers and writers for input tables, CSV, JSON, versioned tables and stream replay."""
