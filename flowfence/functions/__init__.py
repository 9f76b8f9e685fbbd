"""Row-level expressions.

Functions ending in ``_sql`` return SQL strings, so the DataFrame operators and the functions
exposed to SQL users share one definition.
"""
