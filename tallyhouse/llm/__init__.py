"""Operators that turn a text corpus into training data for language models.

Unless noted otherwise, operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string
``text``, and handle edge cases as in ``corpus.deduplicate_by_doc_id`` and ``corpus.select_texts``:

- null text is treated as empty, and text is never truncated;
- rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``;
- other columns are ignored regardless of name, and empty input produces empty output.
"""
