"""Operations on text corpora for training language models.

Each module holds one operator as a function over DataFrames; ``jobs`` applies
them to the tables of a folder.
"""
