"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take DataFrames of documents
with an integer `doc_id` and a `text` column; `earshot.llm.queries` runs them on a data directory.
"""
