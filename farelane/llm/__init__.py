"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to the tables of one folder. Nothing outside this
package imports it.

Conventions shared by all operators: a NULL text counts as empty, a NULL id is
carried through as it is, rows sharing an id are one document each unless the
operator says otherwise, and columns that an operator does not name never
reach its plan, so their names cannot clash.
"""
