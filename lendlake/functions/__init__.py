"""Column expressions for the lending business rules, shared by all jobs."""
