"""Medallion layers: bronze preserves raw data, silver cleans and flags it, and only gold filters out invalid rows."""
