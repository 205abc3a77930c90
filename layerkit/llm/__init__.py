"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
vectors, and a job that applies it to the tables of a folder:

* ``mixing``          - draw sources in target proportions.
* ``line_spread``     - remove lines that many sites share.
* ``simhash``         - near-duplicate documents by fingerprint distance.
* ``token_prefixes``  - exact token counts of texts and all their prefixes.
* ``decontamination`` - benchmark passages found by a positional index.
* ``toxicity``        - restore disguised words, then score texts.
* ``neighbours``      - nearest vectors by cross-polytope hashing.
* ``repeats``         - remove long byte strings that occur twice.
* ``sharding``        - pack groups of equal texts into even shards.
* ``language``        - language of web pages from several kinds of evidence.
* ``exact_copies``    - documents with equal texts, and which one stays.
* ``word_runs``       - phrases that repeat back to back.
* ``target_selection`` - draw the documents that resemble a target corpus.
"""
