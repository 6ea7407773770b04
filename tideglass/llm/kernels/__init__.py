"""Array routines that run inside tasks, on batches of bounded size."""
