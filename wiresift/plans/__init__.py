"""End-to-end batch jobs that read the input, apply the operators in order and write the results."""
