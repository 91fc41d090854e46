"""Column expressions and fixed vocabularies shared by all jobs."""
