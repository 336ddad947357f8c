"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Unless documented otherwise, each document is a row with an
integer ``doc_id`` and a ``text`` column, null text is treated as empty, and output columns
overwrite input columns of the same name.
"""

from tradeloom.execution import register_module_by_value

register_module_by_value(__name__)
