"""Operators that prepare text corpora for training language models.

Each module holds one operator on Spark DataFrames:

* ``source_mix``        sources drawn to target weights by balanced sampling
* ``quality_rules``     rules whose limits follow each language and source
* ``jaccard_join``      near-duplicate groups by exact n-gram Jaccard similarity
* ``substring_dedup``   repeated passages removed across documents
* ``reply_trees``       reply trees turned into formatted conversations
* ``html_text``         main text of web pages
* ``language_id``       language by rank-order n-gram profiles
* ``bpe``               byte-pair encoding and decoding
* ``fingerprint``       order-independent fingerprints with a likeness
* ``quality_score``     calibrated quality classifier
* ``token_counts``      token counts by a shared table of frequent words
* ``prefix_trie``       conversation beginnings shared between conversations
* ``whitening``         embeddings whitened by their exact covariance

``queries`` applies them to the corpus tables with production parameters.
"""
