"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise, edge cases are handled as follows:

* Null text is treated as empty, and invalid UTF-8 as U+FFFD. Text is never truncated.
* Every input row produces its own output, even if it is a duplicate or its ``doc_id`` is null.
* Empty input produces an empty result with the usual schema.
* Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""
