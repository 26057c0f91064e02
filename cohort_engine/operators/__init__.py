"""DataFrame-to-DataFrame building blocks. Nothing here triggers a job."""
