"""Write the output files of the check, add and remove commands to their run folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.hashes import is_blockable
from watchfloor.plans.blocklist.inputs import HashBatch
from watchfloor.sources.reports import write_manifest, write_csv_with_counts

log = logging.getLogger(__name__)

# Maps each report column to its CSV header.
REPORT_HEADER = {
    "request_id": "requestId",
    "hash_value": "hash",
    "hash_type": "hashType",
    "on_blocklist": "onBlocklist",
    "blocklist_os_types": "blocklistOsTypes",
    "blocklist_scopes": "blocklistScopes",
    "blocklist_sources": "blocklistSources",
    "in_threat_intel": "inThreatIntel",
    "threat_intel_sources": "threatIntelSources",
    "threat_intel_names": "threatIntelNames",
    "reputation_verdict": "reputationVerdict",
    "os_type": "osType",
    "matched_id": "matchedId",
    "entry_scope": "scope",
}
CHANGE_OUTCOMES = (
    "added",
    "would-add",
    "already-blocked",
    "removed",
    "would-remove",
    "not-found",
)


def write_rejects(
    batch: HashBatch, folder: str, skip_md5: bool = False
) -> dict[str, int]:
    """Write invalid requests and skipped inputs to CSV, and return their row counts."""
    skipped = batch.skipped.withColumn(
        "reason", F.lit("not an MD5, SHA1 or SHA256 in hex")
    )
    if skip_md5:
        md5_hashes = batch.hashes.filter(~is_blockable("hash_type"))
        reason = F.lit("an entry can't hold an MD5")
        skipped = skipped.union(
            md5_hashes.select("request_id", "hash_value", F.lit(1), reason)
        )
    invalid_count, _ = write_csv_with_counts(
        batch.invalid_requests(), f"{folder}/invalid_requests"
    )
    skipped_count, _ = write_csv_with_counts(skipped, f"{folder}/skipped_inputs")
    if invalid_count or skipped_count:
        log.warning(
            "%d requests are invalid and %d inputs were skipped; see %s",
            invalid_count,
            skipped_count,
            folder,
        )
    return {"invalidRequests": invalid_count, "skippedInputs": skipped_count}


def write_change_report(
    df: DataFrame,
    folder: str,
    command: str,
    dry_run: bool,
    reject_counts: dict[str, int],
) -> None:
    """Write the CSV report of an add or remove, and a manifest with its outcome totals."""
    path = f"{folder}/report"
    row_count, outcomes = write_csv_with_counts(
        df, path, REPORT_HEADER, "outcome", CHANGE_OUTCOMES
    )
    totals = {"rows": row_count, "outcomes": outcomes, **reject_counts}
    manifest = {"command": command, "dryRun": dry_run, "totals": totals}
    write_manifest(df.sparkSession, folder, manifest)
