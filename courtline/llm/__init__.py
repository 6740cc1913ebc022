"""Operators that prepare text corpora for language-model training.

Every operator takes a documents table (`doc_id`, `text`, and any other columns) as a DataFrame.
`queries` holds the jobs that run them over a stored table.
"""
