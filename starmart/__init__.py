"""starmart: a dimensional sales warehouse built as Spark DataFrame jobs.

The package turns operational feeds (customer, product and seller snapshots,
sale headers and sale lines) into a star schema with type-2 slowly changing
dimensions, a generated calendar and a sales fact joined to the dimension
versions valid at the time of each sale. On top of the star it offers
integrity checks, revenue-against-target KPIs, hierarchical rollups,
drill-downs and report datasets.

Layout:

* ``sources``   - declared feed schemas, typed readers, table writers, JDBC.
* ``functions`` - Column-level helpers (calendar parts, change detection).
* ``operators`` - reusable DataFrame operators (SCD2, dense keys,
  point-in-time joins, latest-version upserts, checks, cube, ranking).
* ``plans``     - the sales warehouse assembled from those operators, plus
  the report, audit and maintenance jobs.
* ``streaming`` - the fact table kept current from a header stream.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
