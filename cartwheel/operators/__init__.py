"""DataFrame-to-DataFrame operators: cleaning, quality rules and reports."""
