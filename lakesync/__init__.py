"""lakesync: replicate operational databases and issue-tracker exports into analytics tables.

Everything is expressed with the public PySpark DataFrame API so that Catalyst plans the
work and it runs unchanged from a laptop to a large cluster.

Sub-packages:
    functions  column-level transforms (name cleaning, timestamps, JSON value walks)
    sources    readers: landed issue pages, source catalogs, JDBC scans
    operators  DataFrame -> DataFrame building blocks (naming, versions, changelogs, schema work)
    sinks      writers: direct, staged-and-published, schema-evolving, whole-table replace
    plans      multi-step jobs: schema replication, issue family full and incremental sync
    streaming  Structured Streaming versions of the issue upsert and landing metrics
    jobs       ready-made reports over a folder of input tables, one function per report
"""

__version__ = "0.1.0"
