"""Preparing text corpora for language-model training, as Spark jobs over document tables.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and whatever else it holds)
and returns a DataFrame.  Nothing outside this subpackage imports it.
"""
