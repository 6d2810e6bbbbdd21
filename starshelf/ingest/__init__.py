"""Parses raw text into typed staging tables and tracks every rejected line."""
