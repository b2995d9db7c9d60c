"""edaphic: load soil-laboratory result sheets into a long-format master table with Spark.

The package turns decoded laboratory sheets (one row per sheet row) into validated master-table
rows, for many deliveries in one job:

    sheet rows -> current version -> block anchors -> block rows -> sample roster
    -> event matching -> unpivot -> crosswalk -> checks -> cleaning -> master rows -> append

Sub-packages:
    sources    reading the input tables with a schema check; writing the master table and side outputs
    functions  Column -> Column helpers (sample-ID parsing, value cleaning, numeric tests)
    operators  DataFrame -> DataFrame steps (blocks, roster, events, readings, checks, analytics)
    plans      whole loads composed from the operators, and the named jobs of (spark, base_dir)
    streaming  the same loads driven by Structured Streaming micro-batches
"""

__version__ = "0.1.0"
