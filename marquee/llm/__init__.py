"""Operators that prepare text for language-model training.

Each module holds one operator over Spark DataFrames; :mod:`marquee.llm.queries`
applies them to a folder of Parquet tables.
"""
