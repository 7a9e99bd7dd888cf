"""Embedding search and relevance analytics over product catalogues, as Spark jobs.

The package ingests products, queries and relevance judgments, embeds text with a
pluggable encoder, keeps the vectors in an appendable index table, answers exact and
approximate top-k searches for one query or a whole table of them, measures how well
similarity agrees with the judgments, and tunes a linear adapter on those judgments.

Layout:

- ``sources``   readers for the delivered tables and tab-separated files
- ``functions`` column expressions and Arrow-batched UDFs (grades, texts, encoders, vectors)
- ``operators`` DataFrame operators (catalogue preparation, index, kNN, IVF, evaluation, training)
- ``plans``     end-to-end jobs and named queries over a folder of tables
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
