"""Preparation of text corpora for training language models.

Every module is one operation on a DataFrame of documents, pages or chat
messages.  ``spendlens.llm.queries`` applies them to a folder of tables.
"""

from spendlens.functions.workers import ship_package_by_value

ship_package_by_value()
