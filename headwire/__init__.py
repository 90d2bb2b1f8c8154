"""headwire: Spark jobs for a financial-headline event feed.

Events (id, headline, source, timestamp) arrive as JSON at a validating
gateway, are published to a topic, landed in bronze, cleaned into silver and
quarantine tables, archived as JSON lines, labelled with a sentiment scorer
and counted in batch reports and live streams.  Every operator is a plain
DataFrame -> DataFrame (or Column -> Column) function, so the same code runs
on a table and on a stream.

Sub-packages:

* ``functions``  - column expressions (payload decoding, ids, times, text)
* ``operators``  - DataFrame transforms (validation, dedup, reports, sentiment)
* ``sources``    - readers and writers (tables, topic folders, archive, lake)
* ``streaming``  - stateful streaming operators and the micro-batch runner
* ``plans``      - runnable jobs and queries taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
