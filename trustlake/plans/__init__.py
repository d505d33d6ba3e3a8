"""Pipelines that build or maintain multiple tables in dependency order."""
