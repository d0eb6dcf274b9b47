"""litspark: harvesting, normalization and ranked search of bibliographic records on Spark.

The package turns stored provider responses (OpenAlex JSON, arXiv Atom, Crossref JSON) and
bulk-loaded records into one typed ``works`` table, and runs BM25 search over it from the
DataFrame API or Spark SQL.

Layout:

* ``functions``  column expressions that clean DOIs, dates, names, abstracts and JSON extras
* ``sources``    table readers with declared schemas, payload parsers, provider specs,
                 the harvester and the snapshot table store
* ``operators``  DataFrame-to-DataFrame jobs (normalize, pages, requests, retry, search)
* ``plans``      whole jobs that read a data folder, write their outputs and return them
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
