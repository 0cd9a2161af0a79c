"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents (or vectors):

* ``string_tiling``  finds benchmark passages in documents, also reordered ones
* ``wordpiece``      counts word pieces with a linear longest-match automaton
* ``class_lm``       scores documents with a class-based bigram model
* ``quality_pu``     rates quality from trusted positives and unlabelled text
* ``language_id``    identifies languages with character language models
* ``simhash``        groups near copies by fingerprint distance
* ``token_records``  writes token ids as checked binary records with an index
* ``sharding``       deals records to weighted shards by rendezvous hashing
* ``voronoi``        exact top-k search by inner product
* ``bpe_trie``       byte-pair encoding and decoding over a prefix trie
* ``chat``           formats conversations and marks what counts in training
* ``k2_treap``       ranks documents by the terms they share with a text
* ``collocations``   finds phrases whose words belong together

``jobs`` applies each of them to a folder of tables.
"""
