"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and leaves its input unchanged. Documents are
rows with an id and a text; other columns are ignored, whatever their names, and a null
text counts as an empty one. ``queries`` holds the runnable jobs over a folder of tables.
Nothing outside this subpackage imports it.
"""
