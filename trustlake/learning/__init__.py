"""Evaluate record matching against labelled pairs, and train models to replace manually tuned thresholds."""
