"""Preparing text corpora for language-model training.

Each module holds one operation on DataFrames of documents and the ready-made
job that runs it over a folder of tables with production parameters.
"""
