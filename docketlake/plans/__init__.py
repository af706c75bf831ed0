"""End-to-end jobs: read the court tables, run operators, write outputs."""
