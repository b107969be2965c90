"""Prepare a text corpus for language model training: extract, filter, deduplicate, mix and tokenise.

Operators expect fixed input column names: ``doc_id``, ``text`` and ``source`` for documents; ``page_id``,
``url`` and ``html`` for pages; ``vec_id`` and ``embedding`` for vectors. Nothing else in the library depends
on this package.
"""

from nearsay.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
