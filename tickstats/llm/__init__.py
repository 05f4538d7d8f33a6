"""Operators that prepare text for training language models: quality and
toxicity scores, duplicate removal, fingerprints, tokenization, packing, URL
filters and web archives.

Every operator takes a DataFrame and the names of its id and text columns, and
reads nothing else of it, so further columns never clash with its own."""
