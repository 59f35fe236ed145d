"""Spark session utilities: checkpoints, concurrent jobs and control data."""
