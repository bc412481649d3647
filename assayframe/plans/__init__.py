"""End-to-end batch jobs that combine the operators and write their results."""
