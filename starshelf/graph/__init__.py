"""Whole-graph analyses of the links between products."""
