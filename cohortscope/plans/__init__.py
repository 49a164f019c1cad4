"""End-to-end jobs that take input and output paths and publish their results."""
