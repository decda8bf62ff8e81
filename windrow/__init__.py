"""Windowed counts, word counts and log monitoring over keyed record streams with PySpark.

The package is organized in layers, each building on the previous ones:

* ``functions``: column expressions (JSON fields, words, timestamps, encodings, output formats).
* ``sources``: topics, tables and the keyed tables that store job state.
* ``operators``: DataFrame transformations.
* ``models``: machine learning transformations.
* ``streaming``: restartable Structured Streaming jobs and the application that runs them.
* ``maintenance``: batch jobs that import, correct and replay data into persisted tables.
* ``plans``: named queries that run an operator, model or job over a directory of tables.

``llm`` contains optional operators for training corpora. None of the layers imports it.
"""
