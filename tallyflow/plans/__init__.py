"""End-to-end batch jobs that read inputs, apply operators and write results."""
