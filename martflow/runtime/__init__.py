"""What jobs need from their session: files, shared storage, size checks and concurrency."""
