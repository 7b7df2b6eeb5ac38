"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, mix and encode.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty, and long text is never truncated.
- A document is identified by the combination of id and text, so ids may be null or duplicated.
- Extra columns are ignored or passed through. Output columns overwrite input columns of the same name.
- Empty input produces empty output.

``kernels`` contains the executor-side numpy code, and ``jobs`` applies each operator to a data directory.
"""
