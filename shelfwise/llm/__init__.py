"""Preparation of text corpora for language-model training, on Spark DataFrames.

Every module holds one operator and its table-level job of
``(spark, tables_folder)``:

- ``mixing``: mix sources to target weights
- ``quality``: quality classifier
- ``language``: language identification
- ``suffixes``: removal of repeated byte strings, first copy kept
- ``passages``: removal of repeated word windows, every copy removed
- ``fingerprints``: anchor-based document fingerprints
- ``packing``: best-fit packing of token sequences
- ``near_duplicates``: near-duplicate documents
- ``embedding_links``: near-duplicate vectors
- ``archives``: ARC to WARC conversion
- ``vector_codes``: vectors compressed to one byte per part
- ``sentence_pieces``: SentencePiece encoding and decoding
- ``filter_audit``: how document filters interact, in every order
"""
