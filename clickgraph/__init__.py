"""clickgraph: Spark jobs for encyclopedia page-view logs and social follow graphs.

Two families of batch (and streaming) jobs, all written against the Spark
DataFrame API so that Catalyst plans them and executors do the work:

* page-view logs: percent-decode, tokenize, date and filter hourly dump lines,
  then roll the clean rows up into per-title daily series, reports and audits;
* follow graphs: parse ``follower<TAB>followee`` export lines, then count,
  rank (PageRank, HITS), group (components, cores, communities) and report.

Subpackages:

``functions``  Column expressions (decoding, tokenizing, title rules, dates).
``sources``    Readers for raw text dumps and Parquet tables, and the sinks.
``operators``  DataFrame-to-DataFrame building blocks.
``plans``      Whole queries and jobs, each a function of a session and paths.
``streaming``  Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"
