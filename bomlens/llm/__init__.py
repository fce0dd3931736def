"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with `doc_id` (long) and `text` (string) columns. Unless its
docstring says otherwise:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
- Other columns are ignored regardless of their names. Functions that return documents pass them through.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
