"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, they handle edge cases the same way:

- null text is treated as empty, and long text is never truncated;
- every row produces a result, including duplicate rows and rows with null or non-unique ids;
- extra columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Nothing else in framematch depends on this package.
"""
