"""Multi-step batch jobs that read and write stored tables. All are idempotent."""
