"""Text corpus preparation for language-model training: cleaning, deduplication, decontamination and mixing.

Operators read an integer ``doc_id`` column and a ``text`` column, and ignore others unless documented otherwise.
Nothing else in the library depends on this package.
"""
