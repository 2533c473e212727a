"""floodlens: Spark jobs for flood-insurance policy analysis.

The package turns published policy records into tract-level rate summaries and
cost-change studies, keeps the policy table current from a correction feed,
extracts field dictionaries from HTML pages, and audits downloaded files
against their manifests. Every job is a chain of DataFrame transformations, so
Catalyst plans the scans, shuffles and joins.
"""

__all__ = ["config"]
