"""Trends, estimates and models that help to assess a new file."""
