"""tarmac: flight delay preparation, statistics and modelling on Spark DataFrames.

The library turns landed airline on-time files into a typed flights table,
profiles and cleans it, encodes features and tunes regression models, all as
Spark jobs. Sub-packages:

- ``sources``: reading the landed tables, writing reports.
- ``functions``: column expressions (integer parsing, clock minutes, dates).
- ``operators``: table operators (cleaning, statistics, encoding, selection,
  models, tuning).
- ``plans``: the feature presets and the end-to-end jobs built from them.
- ``streaming``: incremental and streaming ingestion of deliveries.
"""

__version__ = "0.1.0"
