"""Entity resolution: identify pairs of records that refer to the same person.

A false match is worse than a missed match, and missing values never count as evidence.
"""
