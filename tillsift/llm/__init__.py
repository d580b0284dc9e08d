"""Text corpus preprocessing for language model training.

All operators take and return DataFrames and follow these conventions:

- Null text is treated as an empty string, but stays null in text output columns.
- Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Operators that add columns preserve all existing columns, regardless of name, except that an
  added column replaces an existing one with the same name.

No other module in the library imports this package.
"""
