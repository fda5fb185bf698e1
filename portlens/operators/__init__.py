"""DataFrame operators: cleaning, statistics and quality checks."""
