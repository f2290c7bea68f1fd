"""Preparation of text corpora for language-model training.

Each module holds one operation on DataFrames of documents, pages or vectors;
``queries`` applies them to whole tables. Nothing else in the library depends
on this subpackage.
"""
