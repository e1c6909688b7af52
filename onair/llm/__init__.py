"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to the tables of a folder.  The rest of the library does not import this
package.
"""
