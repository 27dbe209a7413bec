"""End-to-end jobs: read inputs, run operators, write results."""
