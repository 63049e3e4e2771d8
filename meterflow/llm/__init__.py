"""Prepare text corpora for language model training: clean, deduplicate, tokenize, pack, store.

Operators take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise:

* null text is treated as empty, and text is never truncated;
* every input row is a document, even if its id is null or duplicated; null ids sort last;
* empty input produces an empty result with the usual schema;
* extra columns never affect an operator. Where they are passed through, a result column replaces
  any input column of the same name.
"""
