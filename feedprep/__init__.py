"""feedprep: Spark jobs that turn raw marketing inputs into model-ready feeds.

The package turns a broadband provider's raw sales documents, agency media
plans, events calendar, press coverage, price list and promotions into tidy,
typed tables for a marketing-mix model. Every operator takes and returns a
Spark ``DataFrame``; nothing is collected to the driver except bounded
metadata (schemas, row counts, version numbers).

Layout:

* ``sources``   -- reading and writing tables, CSV folders, snapshots and
  versioned collections.
* ``functions`` -- ``Column`` expressions: text cleaning, date handling and
  the free-text calendar date parser.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` steps: column checks,
  weekly counting and gap filling, reshaping, ranking, interval work and
  profiling.
* ``plans``     -- the feeds and reports themselves, each as a function over
  DataFrames plus a ``*_job(spark, root)`` form that reads the raw tables
  from a folder.
* ``streaming`` -- Structured Streaming versions of the feeds that must stay
  current as documents arrive.
"""

__version__ = "0.1.0"
