"""Operators that prepare a text corpus for training language models.

They take `docs`, a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, null text is treated as empty, ids may be null or duplicated, each input row produces
one output row, and empty input produces an empty result. Other columns are ignored or nested in a
struct named `document`, so their names can't collide with output columns.
"""
