"""Column expressions that use only Spark built-ins and never trigger a job."""
