"""Text corpus preprocessing for language model training.

Most operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they ignore all other columns regardless of name. Null text is treated as empty.
Operators that return documents pass all other columns through unchanged.

The rest of the library does not depend on this package.
"""
