"""Operators that turn a web crawl into training data for language models.

Most operators take *documents*: a DataFrame with a long ``doc_id`` and a string ``text``. Other
columns are ignored regardless of name, unless passed through with an operator's ``keep``
argument. If a passthrough column has the same name as an output column, the output replaces it.

A *word* is a maximal run of characters other than the space and U+0009 to U+000D.
"""
