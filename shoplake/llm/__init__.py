"""Preparation of text corpora for language-model training, one module per operator.

Operators take DataFrames and return DataFrames; `queries` applies each of them to the
tables of one folder. Texts may be null, empty or very long, and input tables may hold
extra columns: every operator reads only the columns it names.
"""
