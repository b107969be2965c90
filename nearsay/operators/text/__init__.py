"""Text annotation using models stored as ordinary tables.

Documents are rows with a unique ``doc_id`` and a ``text``; any other columns are passed through. Each
``with_*`` operator adds an annotation *layer*: a column with one array per sentence and one value per
token. Each document stays in a single row, so annotation needs no shuffle. The ``*_table`` operators
explode layers into one row per sentence, token or mention, with 0-based ``sent_idx`` and ``tok_idx``.
"""
