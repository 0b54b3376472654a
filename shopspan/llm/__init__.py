"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames; ``queries`` applies them to the tables in a directory.
Nothing else in the library depends on this package.
"""

from shopspan.execution import register_pickle_by_value

register_pickle_by_value(__name__)
