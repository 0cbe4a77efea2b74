"""End-to-end jobs: each reads the tables of a data folder and returns its result."""
