"""Text corpus preparation for language-model training. Nothing else in logwake depends on this package.

Documents are rows with ``doc_id`` and ``text``; some operators also read ``source`` and ``lang``. Null text is treated
as empty. Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
