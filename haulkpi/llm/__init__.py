"""Text corpus work for language-model training data: cleaning, deduplication,
decontamination, mixing, sharding, tokenization and chat formatting.

Each module holds one operator with a general interface over any table that has
an id and a text column; ``jobs`` applies them to whole tables. Operators read
only the columns they are told to and name their results themselves, so further
columns of the input never clash with theirs.
"""
