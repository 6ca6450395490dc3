"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. They scan it
more than once, so it should be materialized. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated. A task needs enough
  memory for roughly a dozen copies of its longest text.
- A null `doc_id` is a valid id and sorts first.
- Extra columns are ignored. Operators that return full rows pass them through, except that an
  output column overwrites an input column of the same name.
- Empty input produces empty output.
"""
