"""seclens: Spark-native profiling, enrichment and analysis of network-security event logs.

Every public function is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
transformation that Catalyst plans and the cluster runs; nothing collects event rows
to the driver.

Subpackages:

- ``sources``    typed readers and writers: event log, gazetteer, stored stages, upserts
- ``functions``  column expressions: time parsing, IPv4 parsing, encoders, payload checks
- ``operators``  table operators: profiling, gazetteer cleaning, geocoding, IP location,
                 flows, payload audit, language detection, time series
- ``plans``      end-to-end jobs and the named query catalogue
- ``streaming``  Structured Streaming jobs: incremental ingest, live counts, live geocoding
"""

__version__ = "0.1.0"
