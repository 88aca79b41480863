"""Company-by-year ownership panels on Apache Spark.

A firm registry provides incomplete records of company control. This package joins the registry into a master table,
uses a language model to research the gaps, parses the responses into a clean panel, publishes it, and analyses both.

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``learning``: trained models.
* ``sources``: readers, writers and stored tables.
* ``plans``: batch jobs that persist state or publish files.
* ``streaming``: Structured Streaming jobs.
* ``queries``: every job and report as a function of a session and an input table directory.
"""
