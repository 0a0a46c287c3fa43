"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`forecastry.llm.queries`
applies them to whole tables and reports compact digests of their results.
"""
