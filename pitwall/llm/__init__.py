"""Text corpus preparation for language model training: extraction, filtering, cleaning and mixing.

Operators take and return DataFrames. `queries` applies each of them to a directory of tables. Nothing
else in the library depends on this package.
"""
