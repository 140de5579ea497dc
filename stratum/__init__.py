"""stratum: Spark jobs that turn messy paged-API and CSV records into keyed marts and reports.

Three data sets are handled end to end: groundwater wells (XML/JSON API pages), development
indicators (paged REST records) and electric-vehicle registrations (CSV drops).  Every stage
is expressed with the DataFrame API so Catalyst plans it and the work scales with the cluster:

* ``stratum.functions``  column expressions (cleaning, parsing, alias resolution, binning)
* ``stratum.operators``  reusable DataFrame operators (dedupe, upsert, histograms, quantiles...)
* ``stratum.sources``    page parsing, paged API reader, CSV drops, snapshot tables
* ``stratum.plans``      the per-data-set jobs and report queries
* ``stratum.streaming``  Structured Streaming ingest and upsert
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
