"""End-to-end batch jobs: read, compute, validate, write, report."""
