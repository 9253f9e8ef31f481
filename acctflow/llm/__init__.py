"""Operators that prepare web pages and documents as language-model training data.

Each module holds one operator over DataFrames; :mod:`acctflow.llm.jobs`
applies them to tables in a folder.
"""
