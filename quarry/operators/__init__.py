"""DataFrame-to-DataFrame operators: checks, cleaning, metrics, cohorts, trends, catalog, users."""
