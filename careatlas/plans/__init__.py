"""Plans: the operators composed into stage tables, jobs and reports."""
