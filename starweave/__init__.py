"""starweave: build and incrementally load star-schema warehouses on Spark DataFrames.

The library turns flat staged records into keyed, junk, calendar and reference dimensions,
resolves them into a fact table, checks keys and constraints, appends later batches and
answers reports over the result.  The consumer-complaints warehouse in
:mod:`starweave.plans.complaints` is the worked example.

Layout:

* :mod:`starweave.functions` - column expressions (match keys, date parsing, flags).
* :mod:`starweave.operators` - DataFrame -> DataFrame warehouse operators.
* :mod:`starweave.sources` - staging readers and the transactional warehouse store.
* :mod:`starweave.plans` - the complaints warehouse, its loads and its reports.
* :mod:`starweave.streaming` - Structured Streaming versions of the incremental jobs.
* :mod:`starweave.jobs` - one ``(spark, data_dir) -> DataFrame`` function per job.
"""

__version__ = "0.1.0"
