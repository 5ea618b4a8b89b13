"""Readers, writers and schemas for stored tables."""
