"""Plans: the daily job, its replay, the terminal-history fold and the named queries."""
