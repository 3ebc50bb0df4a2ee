"""End-to-end batch jobs that compose the operators to read, transform and write data."""
