"""Text preprocessing for language model training: filter, deduplicate, redact, tokenize, pack.

Documents are rows with `doc_id` and `text`. Each operator reads only the columns listed in its
docstring, so extra columns may have any name; operators that return documents pass them through.
Every row is treated as a document, even if its ID is null or duplicated.
"""
