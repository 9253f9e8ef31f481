"""Readers for log folders and typed extracts, always with explicit schemas."""
