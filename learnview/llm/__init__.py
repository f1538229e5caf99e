"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents, vectors or
pages; :mod:`learnview.llm.queries` applies them to a folder of tables.
"""
