"""Text corpus preparation for language-model training: extraction, cleaning, packing and output.

Operators take DataFrames of documents (an integer ``doc_id`` and ``text``) or of web pages
(``page_id``, ``url`` and ``html``). Other columns may have any names. When an operator adds
columns to its input, they overwrite existing columns of the same name.
"""
