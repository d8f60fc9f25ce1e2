"""Prepare text corpora for language-model training: filter, deduplicate, pseudonymise, tokenise, pack and shard.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, even with null ids or duplicate rows, and empty input produces empty output;
- other columns pass through, unless they are overwritten by an output column of the same name.
"""
