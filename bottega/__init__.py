"""bottega: Spark jobs for a retail back office.

The package loads weekly database exports with keyed upserts and a one-off
history backfill, builds the product master from key=value attribute rows,
reports supplier sales and stock movements, prices shipments from rate cards
in four markets, and turns OCR and translation replies into per-language
layout tables.  Every operator is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function, so jobs compose with ``DataFrame.transform``
and Catalyst plans them end to end.

Layout:

* ``bottega.functions``  column expressions (text, numbers, dates, layout)
* ``bottega.operators``  DataFrame operators grouped by workload
* ``bottega.sources``    table scans, file listings and sinks
* ``bottega.plans``      end-to-end jobs over a folder of input tables
* ``bottega.streaming``  Structured Streaming forms of the arrival-driven jobs
"""

__version__ = "0.1.0"
