"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, document operators take a DataFrame with `doc_id` and `text` columns.
They treat NULL text as an empty string and return empty output for empty input. Other columns pass
through unchanged, except that an output column overwrites any input column with the same name.

Nothing else in the library imports this package.
"""

from lotline.session import register_module_by_value

register_module_by_value(__name__)
