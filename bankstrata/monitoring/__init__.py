"""Health reports for the topics, the bronze layer and the batch jobs."""
