"""Batch jobs. Each module transforms input tables into a set of related outputs."""
