"""DataFrame operators: filters, newest-row ranking, span joins, lookups, quality checks and reports."""
