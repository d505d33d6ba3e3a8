"""Column expressions. Unparseable values become null instead of failing the job."""
