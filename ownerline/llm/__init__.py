"""Preparing a text corpus for training language models.

The operators take a table of documents with the columns ``doc_id`` and ``text``.

* Cleaning: ``quality``, ``exact_dedup``, ``near_dedup``, ``decontamination`` and ``url_filter``.
* Repetition within and between texts: ``periodic_runs`` and ``substring_dedup``.
* Embeddings: ``whitening``, which takes a table with a column of vectors instead.
* Privacy: ``secret_scan`` and ``pseudonyms``.
* Output: ``chunk_reuse`` for token IDs, ``token_store`` for their files, and ``sharding``.
* ``queries``: each of them as a function of a session and a folder of input tables.

Nothing else in the library depends on this package.
"""

from ownerline.session import pickle_module_by_value

pickle_module_by_value(__name__)
