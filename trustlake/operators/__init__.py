"""Domain-agnostic DataFrame operators.

All operators return exact results and keep task sizes bounded under data skew, even if one key holds most of the rows.
"""
