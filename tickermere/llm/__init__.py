"""Operators that prepare text corpora for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- every input row is returned with result columns added, overwriting input columns of the same name;
- null text is treated as empty, and text is processed in full regardless of length;
- duplicate rows get identical results, and empty input produces empty output.
"""
