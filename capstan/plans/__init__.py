"""Composed jobs and named jobs over input tables."""
