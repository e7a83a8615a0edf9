"""Operators that turn crawled documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`; vectors are rows with an integer `vec_id` and an `embedding`.
Lower ids are treated as earlier. Rows with a null id cannot be ordered or referenced, so every operator drops them.
Operators work on a projection of their input, so extra columns never affect the result, regardless of their names.
"""
