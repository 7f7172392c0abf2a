"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`, and reads only the
columns it references, so other columns may have any name. An id identifies a single text: rows
that share an id must be exact duplicates. The rest of the library does not depend on this package.
"""
