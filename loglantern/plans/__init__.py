"""End-to-end batch jobs that combine operators and store the results in a warehouse."""
