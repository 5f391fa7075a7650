"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer
``vec_id`` and an ``embedding``. An operator that returns its input rows passes all other columns
through, regardless of name, but overwrites any that have the same name as a column it adds.

Nothing else in the library depends on this package. See README.md in this directory for details.
"""
