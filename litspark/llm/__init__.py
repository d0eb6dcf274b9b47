"""Operators for preparing language-model training text at corpus scale.

Every operator takes and returns Spark DataFrames; :mod:`litspark.llm.queries` applies them to
the tables of a data folder.
"""
