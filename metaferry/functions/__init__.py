"""Column expressions for names, ancestry, policies and log entries, using only Spark built-ins."""
