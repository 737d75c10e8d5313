"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, they follow these rules:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Other columns are never read. Operators that add columns pass the existing ones through,
  overwriting any with the same name as an added column.
- IDs should be unique, but null or duplicate IDs do not raise an error. Each row is evaluated on
  its own text, and rows with the same ID and text get the same result.
"""
