"""Operators that turn raw documents and web pages into language-model training data.

Each module holds one operator with its general interface, and a job of
`(spark, folder)` that applies it to the folder's `documents` or `pages` table.
"""
