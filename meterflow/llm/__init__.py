"""Operators for preparing language-model training data.

Each module holds one operator over a general DataFrame and the job that
applies it to a table of the corpus (`documents`, `embeddings`, `pages`,
`labels`), read from `<root>/<name>.parquet`.
"""
