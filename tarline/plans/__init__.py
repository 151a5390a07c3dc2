"""End-to-end jobs that compose operators, write outputs and return the written data."""
