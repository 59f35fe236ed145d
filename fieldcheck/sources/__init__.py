"""Readers for datasets, export files and project settings."""
