"""Operators that turn a documents table into training data for a language model.

A documents table has an integer ``doc_id`` and a ``text`` column; some operators also read ``lang`` or ``source``.
Any column may contain duplicates or nulls. Null text is treated as empty, and each row is a separate document, even
if it duplicates another. Extra columns may have any name: operators that return documents pass them through, and
reporting operators ignore them. Empty input produces empty output.

The rest of the library does not depend on this package.
"""
