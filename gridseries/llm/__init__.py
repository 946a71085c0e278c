"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with ``vec_id`` and
``embedding``. Extra columns never affect them, regardless of name. The rest of ``gridseries`` does not
depend on this package.
"""
