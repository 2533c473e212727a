"""Readers for the policy, correction-feed, dictionary-page, manifest and file tables."""

from floodlens.sources.tables import (
    FILE_SCHEMA,
    MANIFEST_ENTRY_FIELDS,
    PAGE_SCHEMA,
    POLICY_COLUMNS,
    POLICY_SCHEMA,
    UPDATE_SCHEMA,
    read_manifests,
    read_pages,
    read_policies,
    read_policy_updates,
    read_stored_files,
)

__all__ = [
    "FILE_SCHEMA",
    "MANIFEST_ENTRY_FIELDS",
    "PAGE_SCHEMA",
    "POLICY_COLUMNS",
    "POLICY_SCHEMA",
    "UPDATE_SCHEMA",
    "read_manifests",
    "read_pages",
    "read_policies",
    "read_policy_updates",
    "read_stored_files",
]
