"""Operators for building language-model training corpora.

Each module holds one operator over DataFrames and the ready-to-run query that
applies it to a folder of tables: near duplicates, vector search, secret scans,
token counts, web archives, toxicity, language identification, benchmark
decontamination, source mixing and licence scans.  Nothing else in the library
imports this subpackage.
"""
