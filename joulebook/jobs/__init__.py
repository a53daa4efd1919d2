"""End-to-end batch jobs that take input and output paths."""
