"""Bronze-to-silver batch jobs, table maintenance, and orchestration of all loads."""
