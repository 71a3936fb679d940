"""Record versions: re-extractions, the registrar change feed, and their combination.

A record (``col0``) is extracted repeatedly and also changed through a feed of inserts (``I``,
which set all ten fields), updates (``U``, which set the fields they carry) and deletes (``D``).

The current state of a record is computed as one hash aggregation per record rather than a
sequential replay. Order events by ``(time, kind, tiebreak)``. Extractions, inserts and deletes
reset the record; updates only patch. For each field, the value that survives is the one from the
latest event that either resets the record or carries a non-NULL value for that field, and the
record exists when its latest reset is an extraction or an insert. Each of those is a ``max`` of a
struct, so Spark combines them map-side: a record with a huge history never lands in one task,
redelivered changes (identical rows) are harmless, and the result does not depend on arrival
order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.text import digits_as_long
from coursegrid.operators import ordering
from coursegrid.schema import RECORD_FIELDS

EXTRACTION, INSERT, UPDATE, DELETE = "E", "I", "U", "D"


def _extraction_tiebreak() -> Column:
    """A stable per-row number so that tied extractions of one record pick one whole row.

    Hashes skip NULLs, so each field is marked, which keeps rows apart whose values sit in other fields.
    """
    return F.xxhash64(*[F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in RECORD_FIELDS])


def latest_extractions(class_sections: DataFrame) -> DataFrame:
    """Each ``col0``'s row with the largest ``extracted_at``; exact repeats collapse.

    A ``max`` over a struct led by ``extracted_at`` and followed by every field, so ties between
    different rows resolve to one whole input row, deterministically.
    """
    cols = ["extracted_at", *RECORD_FIELDS]
    best = class_sections.groupBy("col0").agg(F.max(F.struct(*cols)).alias("_r"))
    return best.select("col0", *[F.col(f"_r.{c}").alias(c) for c in RECORD_FIELDS], "_r.extracted_at")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; repeated deliveries are identical copies."""
    return changes.dropDuplicates(["change_id"])


def _events(class_sections: DataFrame, changes: DataFrame, extraction_rank: int) -> DataFrame:
    return extraction_events(class_sections, extraction_rank).unionByName(change_events(changes))


def change_events(changes: DataFrame) -> DataFrame:
    """Registrar changes as events ``[col0, t, kind, tie, op, fields...]`` (deletes carry no
    fields)."""
    return changes.select(
        "col0",
        F.col("changed_at").alias("t"),
        F.lit(1).alias("kind"),
        F.col("change_id").alias("tie"),
        "op",
        *[F.when(F.col("op") != DELETE, F.col(c)).alias(c) for c in RECORD_FIELDS],
    )


def extraction_events(class_sections: DataFrame, extraction_rank: int = 2) -> DataFrame:
    """Extractions as reset events; ``extraction_rank`` orders them against changes at equal
    times (2: after changes, 0: before)."""
    return class_sections.select(
        "col0",
        F.col("extracted_at").alias("t"),
        F.lit(extraction_rank).alias("kind"),
        _extraction_tiebreak().alias("tie"),
        F.lit(EXTRACTION).alias("op"),
        *RECORD_FIELDS,
    )


STATE_COLUMNS = ["_reset", "_last", *[f"_{c}" for c in RECORD_FIELDS]]


def record_state(events: DataFrame) -> DataFrame:
    """Per-record summary of any set of events: ``[col0, _reset, _last, _<field>...]``.

    Each summary column is a ``max`` of ``(t, kind, tie, value)`` structs, so summaries of
    disjoint event sets merge with :func:`merge_states` into the summary of their union, in any
    order. This is what lets a stream of changes be folded in batch by batch.
    """
    order = [F.col("t"), F.col("kind"), F.col("tie")]
    resets = F.col("op").isin(EXTRACTION, INSERT, DELETE)
    aggs = [
        F.max(F.when(resets, F.struct(*order, F.col("op").alias("v")))).alias("_reset"),
        F.max(F.struct(*order)).alias("_last"),
    ]
    for c in RECORD_FIELDS:
        candidate = resets | F.col(c).isNotNull()
        aggs.append(F.max(F.when(candidate, F.struct(*order, F.col(c).alias("v")))).alias(f"_{c}"))
    return events.groupBy("col0").agg(*aggs)


def extracted_state(latest: DataFrame) -> DataFrame:
    """The summary that :func:`record_state` gives for records with one event each."""
    order = ["t", "kind", "tie"]
    return latest.select(
        "col0",
        F.struct(*order, F.col("op").alias("v")).alias("_reset"),
        F.struct(*order).alias("_last"),
        *[F.struct(*order, F.col(c).alias("v")).alias(f"_{c}") for c in RECORD_FIELDS],
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merges several summaries of the same records into one per record."""
    return states.groupBy("col0").agg(*[F.max(c).alias(c) for c in STATE_COLUMNS])


def state_records(state: DataFrame) -> DataFrame:
    """Records that exist according to their summary: ``[col0, fields..., updated_at]``."""
    live = state.filter(F.col("_reset.v").isin(EXTRACTION, INSERT))
    return live.select(
        "col0",
        *[F.col(f"_{c}.v").alias(c) for c in RECORD_FIELDS],
        F.col("_last.t").alias("updated_at"),
    )


def apply_changes(class_sections: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of every record after its latest extraction and the change feed.

    Only changes later than the latest extraction apply (all of them when a record was never
    extracted), in ``changed_at`` then ``change_id`` order. Returns ``[col0, fields...,
    updated_at]`` for records that exist at the end; ``updated_at`` is the time of the last
    applied change, else of the extraction. Records without changes are taken as extracted; only the
    others carry a time for each field.
    """
    base = latest_extractions(class_sections)
    changed = changes.select("col0").distinct()
    untouched = base.join(changed, "col0", "left_anti").withColumnRenamed("extracted_at", "updated_at")
    # Extractions sort after changes at the same instant: a change at exactly the extraction
    # time is not later than it, so it must not apply.
    events = extraction_events(base.join(changed, "col0", "left_semi"), 2).unionByName(change_events(changes))
    return untouched.unionByName(state_records(record_state(events)))


def record_history(class_sections: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every record with its validity interval.

    Events: each distinct extraction time of a record and each distinct change, by time, with
    extractions first at equal times and changes by id. An event acts when it is an extraction or
    insert, or an update or delete of an existing record; each acting event starts a version.
    All rows of a record are brought together once, and repeats are dropped there. A record with an
    extreme history is spread over many tasks (:func:`coursegrid.operators.ordering.scanned_by_size`).
    """
    order = ["t", "kind", "tie"]
    extracted = extraction_events(class_sections, 0).withColumn("tie", F.lit(0).cast("bigint"))
    events = extracted.unionByName(change_events(changes))

    def versions(rows: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
        distinct = rows.groupBy("col0", *order).agg(F.max(F.struct("op", *RECORD_FIELDS)).alias("_r"))
        resets = F.col("_r.op").isin(EXTRACTION, INSERT, DELETE)
        marked = distinct.select(
            "col0", *order, F.col("_r.op").alias("op"),
            F.when(resets, F.col("_r.op")).alias("_reset_op"),
            *[F.when(resets | F.col(f"_r.{c}").isNotNull(), F.struct(F.col(f"_r.{c}").alias("v"))).alias(f"_cand_{c}") for c in RECORD_FIELDS],
        )
        carried = scan(
            marked, "col0", order,
            last_before={"_prev_reset": "_reset_op"},
            last_upto={f"_{c}": f"_cand_{c}" for c in RECORD_FIELDS},
        )
        exists_before = F.coalesce(F.col("_prev_reset").isin(EXTRACTION, INSERT), F.lit(False))
        acting = carried.filter(F.col("op").isin(EXTRACTION, INSERT) | exists_before)
        return scan(
            acting.select("col0", *order, "op", *[f"_{c}" for c in RECORD_FIELDS], F.lit(1).alias("_one"), F.col("t").alias("_t")),
            "col0", order, running_sum={"_version": "_one"}, next_after={"_valid_to": "_t"},
        )

    deleted = F.col("op") == DELETE
    return ordering.scanned_by_size(events, "col0", versions).select(
        "col0",
        F.col("_version").cast("int").alias("version"),
        F.col("t").alias("valid_from"),
        F.col("_valid_to").alias("valid_to"),
        deleted.alias("deleted"),
        *[F.when(~deleted, F.col(f"_{c}.v")).alias(c) for c in RECORD_FIELDS],
    )


def change_bases(class_sections: DataFrame, changes: DataFrame) -> DataFrame:
    """For each distinct change, the record as last extracted at or before the change.

    An as-of lookup: extractions and changes of a record are merged in time order (extractions
    first at equal times) and each change takes the latest extraction seen so far, by a
    balanced keyed scan rather than one window per record.
    """
    changed = class_sections.join(changes.select("col0").distinct(), "col0", "left_semi")
    ext = changed.select(
        "col0",
        F.col("extracted_at").alias("t"),
        F.lit(0).alias("kind"),
        _extraction_tiebreak().alias("tie"),
        F.struct("extracted_at", "enrolled").alias("_base"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("string").alias("op"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("string").alias("new_enrolled"),
    )
    chg = distinct_changes(changes).select(
        "col0",
        F.col("changed_at").alias("t"),
        F.lit(1).alias("kind"),
        F.col("change_id").alias("tie"),
        F.lit(None).cast("struct<extracted_at:timestamp,enrolled:string>").alias("_base"),
        "change_id",
        "op",
        "changed_at",
        F.col("enrolled").alias("new_enrolled"),
    )
    merged = ordering.scanned_by_size(
        ext.unionByName(chg), "col0", lambda rows, scan: scan(rows, "col0", ["t", "kind", "tie"], last_before={"_prev": "_base"})
    )
    return merged.filter(F.col("kind") == 1).select(
        "change_id",
        "col0",
        "op",
        "changed_at",
        F.col("_prev.extracted_at").alias("base_extracted_at"),
        F.col("_prev.enrolled").alias("base_enrolled"),
        "new_enrolled",
    )


def orphan_changes(class_sections: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct updates and deletes naming a record never extracted nor inserted."""
    known = class_sections.select("col0").unionByName(
        changes.filter(F.col("op") == INSERT).select("col0")
    )
    pending = distinct_changes(changes).filter(F.col("op").isin(UPDATE, DELETE))
    return pending.join(known, "col0", "left_anti").select(
        "change_id", "col0", "op", "changed_at", "received_at"
    )


def full_section_alerts(class_sections: DataFrame, changes: DataFrame) -> DataFrame:
    """``[col0, change_id, changed_at]``: the first applied change after which a record is full
    (enrolled and capacity ASCII digits, capacity above zero, enrolled at least capacity) while
    just before it the record was not full or did not exist.

    States evolve as in :func:`apply_changes`: from each record's latest extraction, changes
    later than it in ``changed_at`` then ``change_id`` order. A balanced keyed scan over each
    record's events carries the fields forward.
    """
    return alerts_after(latest_extractions(class_sections), changes)


def alerts_after(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The alerts of :func:`full_section_alerts` from one row per record, which has ``col0``,
    ``extracted_at``, ``enrolled`` and ``capacity``."""
    base_events = base.select(
        "col0", F.col("extracted_at").alias("t"), F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("tie"),
        F.lit(EXTRACTION).alias("op"), "enrolled", "capacity",
    )
    later = distinct_changes(changes).join(
        base.select("col0", F.col("extracted_at").alias("_base_t")), "col0", "left"
    ).filter(F.col("_base_t").isNull() | (F.col("changed_at") > F.col("_base_t")))
    change_rows = later.select(
        "col0", F.col("changed_at").alias("t"), F.lit(1).alias("kind"), F.col("change_id").alias("tie"),
        "op", *[F.when(F.col("op") != DELETE, F.col(c)).alias(c) for c in ("enrolled", "capacity")],
    )
    events = base_events.unionByName(change_rows)
    order = ["t", "kind", "tie"]
    resets = F.col("op").isin(EXTRACTION, INSERT, DELETE)
    marked = events.select(
        "col0", *order,
        F.when(resets, F.col("op")).alias("_reset_op"),
        *[F.when(resets | F.col(c).isNotNull(), F.struct(F.col(c).alias("v"))).alias(f"_cand_{c}") for c in ("enrolled", "capacity")],
    )
    exists = F.coalesce(F.col("_last_reset").isin(EXTRACTION, INSERT), F.lit(False))
    enrolled, capacity = digits_as_long(F.col("_e.v")), digits_as_long(F.col("_c.v"))
    full = F.coalesce(exists & (capacity > 0) & (enrolled >= capacity), F.lit(False))

    def flags(rows: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
        states = scan(rows, "col0", order, last_upto={"_last_reset": "_reset_op", "_e": "_cand_enrolled", "_c": "_cand_capacity"})
        return scan(states.select("col0", *order, full.alias("_full")), "col0", order, last_before={"_was": "_full"})

    flagged = ordering.scanned_by_size(marked, "col0", flags).withColumn("_was", F.coalesce(F.col("_was"), F.lit(False)))
    alerts = flagged.filter((F.col("kind") == 1) & F.col("_full") & ~F.col("_was"))
    first = alerts.groupBy("col0").agg(F.min(F.struct("t", "tie")).alias("_a"))
    return first.select("col0", F.col("_a.tie").alias("change_id"), F.col("_a.t").alias("changed_at"))
