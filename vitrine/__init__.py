"""vitrine: Spark jobs for retail product catalogs and their images.

The package turns a retailer catalog export and the fetched image responses into
validated image manifests, reproducible stratified splits, classifier training
inputs, exact nearest-neighbour product matches and evaluation reports. Every
operator is a DataFrame-to-DataFrame function; the modules are:

- ``sources``: table schemas and readers, the shared folder for intermediate
  tables, run and model stores, and writers of the produced tables.
- ``functions``: column expressions and per-row helpers (id normalisation, URL
  lists, image header inspection, PNG decoding, resizing).
- ``operators``: the relational building blocks (catalog, image store, crawl,
  splits, ranking, labels, matching, evaluation, training, images, encoders,
  fetching).
- ``plans``: ready-made jobs taking ``(spark, root)`` where ``root`` holds the
  tables, and DuckDB statements that restate what some of them return.
- ``streaming``: incremental ingest and manifest maintenance with Structured
  Streaming, through an exactly-once upsert log.
"""

__version__ = "0.1.0"


def _ship_with_udfs() -> None:
    """Pickle this package's functions by value, so Python workers need not install it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
