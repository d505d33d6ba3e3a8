"""Reports on the gold tables. They only join and aggregate; all business rules are applied upstream."""
