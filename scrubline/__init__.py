"""scrubline: de-identification of JSON patient records on Apache Spark.

Records arrive as JSON messages on a topic, as landed JSON files or as
responses of a hosted JSON store.  scrubline decodes them against a declared
schema, drops incomplete rows, applies a configured chain of column
transforms (roll a value up into a group, replace it with a constant, cut it
to its first section) and appends the result to a checkpointed table.  Every
step is a DataFrame or Structured Streaming job, so the same code runs on a
laptop and on a cluster.

Packages:

* ``functions`` - column expressions (JSON parsing, cuts, roll-ups, draws)
* ``operators`` - DataFrame -> DataFrame steps and reports
* ``sources`` / ``sinks`` - topic, landed files, output table
* ``streaming`` - checkpointed appends and the streaming jobs
* ``plans`` - the de-identification chain and the jobs over a table folder
* ``session`` / ``paths`` - session settings and path checks
"""

__version__ = "0.1.0"
