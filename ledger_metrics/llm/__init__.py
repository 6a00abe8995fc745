"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take a DataFrame with ``doc_id`` and ``text`` (``page_id``, ``url`` and ``html`` for web pages) and
read no other columns, so extra columns may have any name. Null text is always treated as an empty string.
"""
