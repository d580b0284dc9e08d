"""End-to-end batch jobs that read from an input path and publish outputs."""
