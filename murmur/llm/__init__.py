"""Preparation of text for language-model training.

Each module holds one operator: ``quality`` (adaptive quality rules), ``bpe``
(byte-level BPE over overlapping chunks), ``token_files`` (token-id files with a
perfect-hash index), ``language_model`` (hierarchical Pitman-Yor scoring),
``toxicity`` (weighted pattern grammar), ``simhash`` (near-duplicates by vantage
points), ``exact_dedup`` (persistent digest index), ``warc``
(dictionary-compressed archives), ``packing`` (conflict-constrained best fit),
``chat`` (conversation formatting), ``centroids`` (clustering with exact products),
``slack_packing`` (token packing by subset sums) and ``phrases`` (collocations). ``common`` has what they share.
"""
