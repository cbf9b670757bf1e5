"""Work plans: dry runs of jobs, written as messages that can be reviewed or enqueued."""
