"""Preparation of language-model training text: filtering, deduplication, scanning, packing and scoring.

Every operator takes and returns DataFrames. The functions named ``*_report`` apply one operator to
the tables of a folder with production parameters.
"""
