"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents or web pages; all take
and return DataFrames.  ``queries`` runs each of them over stored tables with
its default settings.

Common rules: a null text counts as empty; every input row has its result, a
repeated row included; an empty table gives an empty result with the same
columns; columns an operation does not need are ignored, whatever their names.
"""
