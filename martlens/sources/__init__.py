"""Typed raw inputs: declared schemas, readers and writers."""
