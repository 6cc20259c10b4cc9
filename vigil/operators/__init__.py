"""Operators: functions from DataFrames to DataFrames.

* ``checks``, ``suite``, ``contract`` — named checks, one-scan suites, declarative column contracts
* ``compare`` — replica diff, load verification, reconciliation, missing records, accuracy against truth
* ``timeliness`` — freshness, deadlines, missed periods, late gaps
* ``ordered`` — previous row, running index and maximum, trailing history, sequence gaps, per (key, bucket)
* ``reports`` — latest results, asset health, scorecards, alert transitions, flakiness, trends
* ``lineage``, ``graph`` — reachability and depth in lineage graphs; connected components of record links
* ``payloads`` — JSON payload classification and typed parsing
* ``profile`` — column profiles with exact or sketched distinct counts
* ``similarity`` — exact and LSH cosine similarity joins
* ``enrich`` — pending inputs, text excerpts, text enrichment with retries
"""
