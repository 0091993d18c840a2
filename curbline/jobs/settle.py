"""Deduplicate and correct a trip feed, then write the trips, their reports and a reconciliation ledger.

Deduplicating first would lose corrections that reference a dropped duplicate. Correcting first would make a corrected
duplicate look like a distinct trip. So each record is joined to its correction, and both are then merged in one step.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.corrections import (
    UPSERT,
    VOID,
    get_valid_corrections,
    precedence,
    get_latest_versions,
)
from curbline.operators.decode import TRIP_FIELDS
from curbline.operators.duplicates import get_dedup_columns
from curbline.operators.lookup import MAX_BROADCAST_ROWS, full_join
from curbline.operators.rules import STANDARD_RULES, ReportRule, check_unique_names
from curbline.session import run_concurrently
from curbline.sources.csv import check_csv_file, write_csv_file
from curbline.sources.files import check_replaceable, checkpoint, staged
from curbline.sources.tables import PICKUP_DATE, write_table

TRIPS, LEDGER = "trips", "ledger"
LEDGER_KEYS = ("job", "vendor_id", "pickup_date")
MOVEMENTS = ("delivered", "copies", "voided", "moved_out", "moved_in", "added")


def _last_change_is(kind: str) -> Column:
    return F.col("_message.change_kind").eqNullSafe(kind)


def _corrected_fields() -> dict[str, Column]:
    """Return the five trip fields after correction. They are null for voided trips, so no report counts those."""
    correction = F.col("_message")
    return {
        name: F.when(correction.isNull(), F.col(name)).otherwise(correction[name])
        for name in TRIP_FIELDS
    }


def _ledger_entries(rules: Sequence[ReportRule]) -> Column:
    """Return an array of the trip's ledger key for each rule, with null where the rule does not match."""
    key_cols = "vendor_id", F.to_date("pickup_ts").alias("pickup_date")
    return F.array(
        *(
            F.when(rule.keeps(), F.struct(F.lit(rule.name).alias("job"), *key_cols))
            for rule in rules
        )
    )


def merge_deliveries(
    feed: DataFrame, corrections: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Deduplicate trips to their first record, adding a ``_deliveries`` count and the correction in ``_message``.

    ``_message`` is the latest correction across all duplicates. A ``seq`` found only in corrections becomes a trip
    with zero deliveries. The feed is shuffled once, or twice if over ``max_broadcast`` records are corrected. Partial
    aggregation reduces a heavily duplicated or corrected trip to one row per task before the shuffle.
    """
    # The aggregation is sort-based, so lead with a high-cardinality key that resolves most comparisons.
    dedup_cols = sorted(get_dedup_columns(feed), key=lambda name: name != "pickup_ts")
    correction = F.struct(
        precedence().alias("precedence"), "change_kind", *TRIP_FIELDS
    ).alias("_message")
    latest_corrections = checkpoint(
        get_latest_versions(get_valid_corrections(corrections)).select(
            "seq", correction
        )
    )
    joined = full_join(
        feed.withColumn("_delivered", F.lit(True)),
        latest_corrections,
        "seq",
        max_broadcast,
    )
    unmatched_seq = F.when(F.isnull("_delivered"), F.col("seq"))
    merged = joined.groupBy(*dedup_cols, unmatched_seq).agg(
        F.min("seq").alias("seq"),
        F.min_by("received_at", "seq").alias("received_at"),
        F.count("_delivered").alias("_deliveries"),
        F.max("_message").alias("_message"),
    )
    return merged.select(*feed.columns, "_deliveries", "_message")


def settled_trips(merged: DataFrame) -> DataFrame:
    """Drop voided trips, apply corrections and add an ``origin`` column: original, updated or inserted."""
    origin = (
        F.when(F.col("_deliveries") == 0, "inserted")
        .when(_last_change_is(UPSERT), "updated")
        .otherwise("original")
    )
    active_trips = merged.filter(~_last_change_is(VOID))
    return active_trips.withColumns(_corrected_fields() | {"origin": origin}).drop(
        "_deliveries", "_message"
    )


def reconcile(
    merged: DataFrame, settled: DataFrame, rules: Sequence[ReportRule] = STANDARD_RULES
) -> DataFrame:
    """Reconcile ``delivered`` record counts with ``settled`` trip counts per report, vendor and local pickup date.

    ``copies``, ``voided`` and ``moved_out`` decrease the count; ``moved_in`` and ``added`` increase it. A trip moves
    when a correction changes its vendor, its date or whether it matches the rule. ``settled`` is counted independently
    from the settled table, so a row that does not balance indicates missing or extra trips in that table.
    """
    delivery_count = F.col("_deliveries")
    old_key = F.col("_before")
    new_key = F.col("_after")
    key_pairs = (
        merged.withColumn("_before", _ledger_entries(rules))
        .withColumns(_corrected_fields())
        .withColumn("_after", _ledger_entries(rules))
        .select(
            delivery_count,
            _last_change_is(VOID).alias("void"),
            F.inline(F.arrays_zip("_before", "_after")),
        )
    )

    def build_entry(ledger_key: Column, **counts: Column) -> Column:
        count_cols = (
            counts.get(name, F.lit(0)).cast("long").alias(name)
            for name in (*MOVEMENTS, "settled")
        )
        return F.struct(ledger_key.alias("account"), *count_cols)

    key_changed = ~F.col("void") & ~old_key.eqNullSafe(new_key)
    old_entry = build_entry(
        old_key,
        delivered=delivery_count,
        copies=delivery_count - 1,
        voided=F.col("void"),
        moved_out=key_changed,
    )
    new_entry = build_entry(
        F.when(key_changed, new_key),
        moved_in=delivery_count > 0,
        added=delivery_count == 0,
    )
    movements = key_pairs.filter(F.coalesce(old_key, new_key).isNotNull()).select(
        F.inline(F.array(old_entry, new_entry))
    )
    settled_keys = settled.select(F.explode(_ledger_entries(rules)).alias("account"))
    entries = movements.union(
        settled_keys.select(
            build_entry(F.col("account"), settled=F.lit(1)).alias("of")
        ).select("of.*")
    )
    grouped = entries.filter(F.col("account").isNotNull()).groupBy(
        *(f"account.{key}" for key in LEDGER_KEYS)
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in (*MOVEMENTS, "settled")))


def settle_feed(
    feed: DataFrame,
    corrections: DataFrame,
    output_dir: str,
    rules: Sequence[ReportRule] = STANDARD_RULES,
) -> DataFrame:
    """Overwrite the ``trips`` and ``ledger`` tables and each rule's CSV report in ``output_dir``; return the ledger.

    Records that differ only in ``seq`` and ``received_at`` are deduplicated, keeping the lowest ``seq``. Trips that
    become identical after correction are not. All output paths are validated before any write. Each output is replaced
    once fully written, with the ledger last. If the job is interrupted between outputs, rerun it.
    """
    spark = feed.sparkSession
    rules_by_path = {f"{output_dir}/{rule.name}.csv": rule for rule in rules}
    check_unique_names(rules)
    for name in (TRIPS, LEDGER):
        check_replaceable(spark, f"{output_dir}/{name}")
    for path in rules_by_path:
        check_csv_file(spark, path)

    # Drop the partition column, since a correction may change the pickup date.
    with staged(merge_deliveries(feed.drop(PICKUP_DATE), corrections)) as merged:
        trips = write_table(settled_trips(merged), f"{output_dir}/{TRIPS}")
        reports = {
            path: rule.printed(rule.summarise(trips))
            for path, rule in rules_by_path.items()
        }
        run_concurrently(
            spark,
            *(
                partial(write_csv_file, report, path)
                for path, report in reports.items()
            ),
        )
        return write_table(reconcile(merged, trips, rules), f"{output_dir}/{LEDGER}")
