"""Cluster matched records into person entities. Source tables are never modified, so bad merges can be recomputed."""
