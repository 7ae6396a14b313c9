"""End-to-end jobs that handle I/O and control flow, leaving transformations to other packages."""
