"""Operators that prepare text for training language models.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions:
text extraction, licence scans, source mixing, language-model scores,
benchmark decontamination, quality scores, top-k vector search, URL lists,
near-duplicate removal and chat formatting.
"""
